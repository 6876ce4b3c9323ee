"""Which stored items are one project.

The same project is stored again by every run, as a listing and as the assets of
its marketplace collection. Items belong together when they share an account
handle, a contract, a chat invite or a site, directly or through other items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.operators.common import join_dimension
from traction.operators.components import connected_components


def resolve_projects(items: DataFrame) -> DataFrame:
    """``uuid, project_id, project_items, listed, traded``, one row per item.

    ``project_id`` is the smallest uuid of the project. Every shared value is a node
    of the graph beside the items that have it, so a value with many items gives
    one link per item and no pairs. NULL and empty values link nothing.
    """
    values = [
        F.lower(F.regexp_extract("twitter", "^[^?/#]*", 0)), F.lower("item_token"), F.col("discord"), F.col("project_url"),
    ]
    nodes = [F.struct(F.lit(kind).alias("kind"), v.alias("value")) for kind, v in enumerate([F.col("uuid"), *values])]
    links = items.select(nodes[0].alias("a"), F.explode(F.array(*nodes[1:])).alias("b")).where("b.value <> ''")
    # Items sort before values, so the smallest node of a component is its smallest uuid.
    found = connected_components(links).where("node.kind = 0").select(
        F.col("node.value").alias("uuid"), F.col("component.value").alias("project_id")
    )
    members = items.select("uuid", "item_type").join(found, "uuid", "left").withColumn(
        "project_id", F.coalesce("project_id", "uuid")
    )
    projects = members.groupBy("project_id").agg(
        F.count("*").alias("project_items"),
        F.coalesce(F.bool_or(F.col("item_type") == "1"), F.lit(False)).alias("listed"),
        F.coalesce(F.bool_or(F.col("item_type") == "2"), F.lit(False)).alias("traded"),
    )
    return join_dimension(members, projects, "project_id", "uuid").select(
        "uuid", "project_id", "project_items", "listed", "traded"
    )

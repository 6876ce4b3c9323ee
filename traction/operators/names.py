"""Stored project names that differ by a letter or two: misspellings and copycats.

Two names within two edits leave the same text when at most two letters are taken
out of each. So every name is listed under all such remainders, and names that meet
are compared exactly. Long names would have very many remainders; cut in three, two
edits leave one of their thirds as it is, and they are listed under their thirds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
LEAST_LETTERS = 8
LONG = 40


def plain_name(name: Column) -> Column:
    """A name in lower case without its asset number, reduced to letters and digits."""
    unnumbered = F.regexp_replace(F.lower(name), r"\s*#\s*[0-9]+\s*$", "")
    return F.regexp_replace(unnumbered, r"[^\p{L}\p{Nd}]", "")


def _remainders(name: Column) -> Column:
    """Hashes of the name, and of what is left without one or two of its letters."""
    size = F.length(name)
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    once = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(i.alias("i"), without(name, i).alias("text")))
    # The second letter stands behind the first, so each remainder is made once.
    twice = F.flatten(F.transform(once, lambda o: F.transform(
        F.filter(F.sequence(F.lit(1), size - 1), lambda j: j >= o["i"]), lambda j: F.xxhash64(without(o["text"], j)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.transform(once, lambda o: F.xxhash64(o["text"])), twice))


def _third(size: Column, part: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a third of a name of this size."""
    start, stop = (F.floor(size * p / 3).cast("int") for p in (part, part + 1))
    return start + 1, stop - start


def _long_pairs(names: DataFrame) -> DataFrame:
    """Pairs of long names, the shorter first, of which one has a third of the other at about its place."""
    size = F.length("name")
    thirds = [F.struct(size.alias("size"), F.lit(p).alias("part"), F.substring("name", *_third(size, p)).alias("text")) for p in range(3)]
    held = names.select(F.col("name").alias("short"), F.explode(F.array(*thirds)).alias("key"))
    places = []
    for fewer in range(EDITS + 1):
        for part in range(3):
            start, length = _third(size - fewer, part)
            places += [
                F.struct((size - fewer).alias("size"), F.lit(part).alias("part"), F.substring("name", F.greatest(start + shift, F.lit(1)), length).alias("text"))
                for shift in range(-EDITS, EDITS + 1)
            ]
    asked = names.select(F.col("name").alias("long"), F.explode(F.array_distinct(F.array(*places))).alias("key"))
    return held.hint("merge").join(asked, "key").where("short <> long").select(F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b"))


def similar_pairs(names: DataFrame, long: int = LONG) -> DataFrame:
    """``name_a, name_b, distance`` of all pairs of different ``name`` values within two edits."""
    listed = names.where(F.length("name") < long + EDITS).select("name", F.explode(_remainders(F.col("name"))).alias("key"))
    # A name has hundreds of remainders, which Spark's estimates miss: never broadcast them.
    one, other = (listed.select(F.col("name").alias(f"name_{side}"), "key") for side in "ab")
    short = one.hint("merge").join(other, "key")
    pairs = short.where("name_a < name_b").select("name_a", "name_b").union(_long_pairs(names.where(F.length("name") >= long)))
    return pairs.distinct().withColumn("distance", F.levenshtein("name_a", "name_b", EDITS)).where("distance > 0")


def similar_project_names(items: DataFrame, projects: DataFrame) -> DataFrame:
    """``name_a, name_b, distance, items_a, items_b, same_project`` of similar names of stored items.

    ``projects`` holds ``uuid`` and ``project_id`` of every item. Plain names of fewer
    than ``LEAST_LETTERS`` characters are left out.
    """
    named = items.select("uuid", plain_name(F.col("item_name")).alias("name")).where(F.length("name") >= LEAST_LETTERS)
    members = named.join(projects.select("uuid", "project_id"), "uuid").groupBy("name", "project_id").agg(F.count("*").alias("n"))
    counts = members.groupBy("name").agg(F.sum("n").alias("items"))
    pairs = similar_pairs(counts.select("name"))
    for side in "ab":
        pairs = pairs.join(counts.toDF(f"name_{side}", f"items_{side}"), f"name_{side}")
    one, other = (members.select(F.col("name").alias(f"name_{side}"), "project_id") for side in "ab")
    same = pairs.select("name_a", "name_b").join(one, "name_a").join(other, ["name_b", "project_id"]).select("name_a", "name_b").distinct()
    return pairs.join(same.withColumn("same", F.lit(True)), ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "distance", "items_a", "items_b", F.coalesce("same", F.lit(False)).alias("same_project")
    )

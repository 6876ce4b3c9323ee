"""The serving table of ratings.

Rows are typed and checked before they are written: required text present,
text no longer than the table's VARCHAR limits (counted in characters), and
the rating rounded half away from zero to two places with at most eight
integer digits, the range of DECIMAL(10,2). Rows that do not fit go to a
rejects table with the first failing reason; the sink never fails half-way on
one bad row, and an apostrophe in a name is just text (writes are typed,
never built as SQL strings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.operators.common import computed_once, first_failing
from traction.schemas import RATINGS, RATINGS_DDL

# Character limits of the serving table's text columns.
TEXT_LIMITS = {"uuid": 100, "item_name": 255, "twitter": 100, "url": 255}
# DECIMAL(10,2) holds at most eight integer digits.
MAX_ABS_RATING = 10**8


def rounded_rating(rating: Column) -> Column:
    """The rating rounded half away from zero to two places, as DECIMAL(10,2)."""
    return F.round(rating, 2).try_cast("decimal(10,2)")


def ratings_checks() -> list[tuple[Column, str]]:
    """Checks a serving row must pass, in order, each with its reject reason."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in ("uuid", "item_name", "url")]
    checks += [(F.char_length(c) > n, f"{c} too long") for c, n in TEXT_LIMITS.items()]
    checks.append(
        (F.col("rating").isNotNull() & ~(F.abs(F.round("rating", 2)) < MAX_ABS_RATING), "rating out of range")
    )
    return checks


def check_ratings(df: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the row fits the serving table)."""
    return df.withColumn("reason", first_failing(ratings_checks()))


def to_serving_rows(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that passed the checks, in the serving layout with the rounded rating."""
    return checked.where(F.col("reason").isNull()).select(
        *extra, "uuid", "item_name", "twitter", "url", rounded_rating(F.col("rating")).alias("rating")
    )


def create_ratings_table(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Create the serving table at ``path`` if missing (and catalogue it as ``table``)."""
    spark.createDataFrame([], RATINGS).write.mode("ignore").parquet(path)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({RATINGS_DDL}) USING parquet LOCATION '{path}'")


def ratings_sink(spark: SparkSession, ratings: DataFrame, path: str, rejects_path: str) -> DataFrame:
    """Append fitting rows of ``uuid, item_name, twitter, url, rating`` to the serving table.

    Returns the rejected rows (input columns plus ``reason``). The table is
    created if missing and only appended to, so a rerun adds its rows again.
    """
    create_ratings_table(spark, path)
    with computed_once(check_ratings(ratings)) as checked:
        to_serving_rows(checked).write.mode("append").parquet(path)
        checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(rejects_path)
    return check_ratings(ratings).where(F.col("reason").isNotNull())


def ratings_sink_jdbc(ratings: DataFrame, url: str, table: str, properties: dict) -> DataFrame:
    """Append fitting rows to a database table over JDBC; returns the rejected rows.

    The driver jar and credentials come from the caller's configuration.
    """
    checked = check_ratings(ratings)
    to_serving_rows(checked).write.jdbc(url, table, mode="append", properties=properties)
    return checked.where(F.col("reason").isNotNull())

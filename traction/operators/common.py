"""Generic relational helpers used by several jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.session import checkpoint_root, scratch_path


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    Written as an aggregate, so rows are combined map-side before the
    shuffle; a hot key never gathers its rows in one task. If ``order`` names columns,
    the greatest row itself is taken, so long texts among them travel only once.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if all(isinstance(c, str) for c in order):
        picked = F.max(F.struct(*dict.fromkeys([*order, *rest])))
    else:
        picked = F.max_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order).

    ``row_number() <= k`` lets Spark plan a partial group limit before the
    shuffle, so even a group holding a third of all rows ships at most ``k``
    rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to its types; absent ones are typed NULLs."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def first_failing(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in reversed(list(checks)):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def spread(df: DataFrame, keys: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` when it has fewer partitions than the cluster has cores.

    Per-row work that is CPU-heavy (tokenising, scoring) runs one task per
    input split; a small or unsplittable input would leave cores idle. On a
    large input (at least one split per core) this is a no-op, so no shuffle
    is added where the scan already spreads the work. Partitioning by
    ``keys`` keeps the assignment deterministic across task retries.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


# Parts over which the rows of one key are dealt in a join to a dimension.
KEY_PARTS = 32


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with one row per ``key``, however many rows share one key.

    The rows of a key, and rows without one, are dealt over ``KEY_PARTS`` parts by the
    hash of ``spread_by``, and the dimension is repeated for every part, so a
    shuffle join never sends a hot key to one task. Spark knows how much a cross join
    repeats (unlike ``explode``), so it broadcasts the repeated dimension only when all
    of it is small.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int"))
    parts = rows.sparkSession.range(KEY_PARTS).select(F.col("id").cast("int").alias("_part"))
    return dealt.join(dimension.crossJoin(F.broadcast(parts)), [key, "_part"], how).drop("_part")


# 64-bit words of the bit field that tells which keys may be in a table: 2 MB.
FIELD_WORDS = 1 << 18


def may_be_in(keys: DataFrame, key: str) -> Column:
    """True for every row whose ``key`` is in ``keys``, and for few others.

    Each key sets one bit of a field of fixed size, which every task gets; nothing is shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * FIELD_WORDS))
    word, bit = F.shiftrightunsigned(place, 6).cast("int"), F.pmod(place, F.lit(64)).cast("int")
    marks = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
    blank = keys.sparkSession.range(FIELD_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = marks.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    field = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits")).scalar()
    return F.getbit(F.get(field, word), bit) == 1


def join_few(rows: DataFrame, dimension: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``join_dimension`` for ``rows`` of which few have a match, such as the words of texts.

    Most rows without a match are left out before anything is shuffled; the join decides on the others.
    """
    return join_dimension(rows.where(may_be_in(dimension.where(F.col(key).isNotNull()), key)), dimension, key, spread_by)


def latest_of_copies(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``latest_by_key`` for a stored table in which most keys have one row, such as posts with their texts.

    Only rows whose key may be repeated are sorted and shuffled to find the greatest;
    the others pass as they are. ``df`` is read again for its keys, so it should cost little to read.
    """
    repeated = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(key)
    marked = may_be_in(repeated, key)
    combined = latest_by_key(df.where(marked), [key], order)
    return df.where(~marked).select(*combined.columns).union(combined)


# The most frequent keys, this many at most, are hot if they have over this many rows.
HOT_KEYS, HOT_ROWS = 1000, 1000


def join_skewed(rows: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` to a table with few rows per ``key``, some of which ``rows`` may have very often.

    The rows of hot keys are dealt over ``KEY_PARTS`` parts by the hash of
    ``spread_by``, and only what ``other`` has for these keys is repeated. The list of
    hot keys has ``HOT_KEYS`` entries at most, which makes it safe to broadcast.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > HOT_ROWS)
    hot = F.broadcast(counts.orderBy(F.desc("_n"), key).limit(HOT_KEYS).select(key, F.lit(True).alias("_hot")))
    part = F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int")
    dealt = rows.join(hot, key, "left").withColumn("_part", F.when(F.col("_hot"), part).otherwise(0)).drop("_hot")
    parts = F.sequence(F.lit(0), F.when(F.col("_hot"), F.lit(KEY_PARTS - 1)).otherwise(0))
    repeated = other.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(repeated, [key, "_part"]).drop("_part")


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several writes, kept on the executors until the last; lost parts are computed anew."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes the data from a second pass over the plan;
    persisting first lets that pass read the cached blocks instead of
    recomputing. The cache is dropped once the checkpoint files exist, and
    the returned frame reads only those files (its lineage is cut).
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, as Parquet under the checkpoint folder, and read it back.

    What follows starts from the files, so a lost executor recomputes nothing before
    them, and Spark knows their size when it chooses between join strategies.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """``stored``, with the rows bucketed by ``key``: grouping or joining by it later does not shuffle them.

    There are ``buckets`` of them, or as many as the session allows in a table.
    """
    spark = df.sparkSession
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    path = scratch_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files are outside the catalogue and stay
    return rows

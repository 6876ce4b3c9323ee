"""The rating topic: publish ratings as messages, consume them, serve them.

Wire format: one unkeyed UTF-8 message per rating, five fields joined by a
pipe: ``uuid|item_name|twitter|url|rating``. A NULL handle or rating travels
as an empty field. Fields are not escaped, so a row whose text contains a
pipe or a line break is rejected rather than sent corrupted.

Decoding accepts batch and streaming DataFrames alike (``msg_partition,
msg_offset, msg_time, value``; a Kafka source's ``partition, offset,
timestamp, value`` are renamed by ``from_kafka``). A message is accepted
when its value is valid UTF-8, splits into exactly five fields, and the
fifth is empty or a finite decimal or exponent number without blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.operators.common import computed_once, first_failing, latest_by_key
from traction.schemas import RATING_MESSAGES
from traction.session import keep_stream_state_on_disk
from traction.sources import serving

# A rating field: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No blanks, no hex, no words like "Infinity".
NUMBER_REGEX = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

MESSAGE_KEY = ("msg_partition", "msg_offset")


# ---------------------------------------------------------------- publish


def message_checks() -> list[tuple[Column, str]]:
    """Checks a rating must pass to travel as a message, each with its reject reason."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in ("uuid", "item_name", "url")]
    unsafe = r"[|\r\n]"
    for c in ("uuid", "item_name", "twitter", "url"):
        checks.append((F.coalesce(F.col(c).rlike(unsafe), F.lit(False)), f"{c} has a separator"))
    return checks


def encode_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(messages, rejected)``: messages have one binary ``value`` column."""
    checked = ratings.withColumn("reason", first_failing(message_checks()))
    text = F.concat(
        F.col("uuid"), F.lit("|"),
        F.col("item_name"), F.lit("|"),
        F.coalesce(F.col("twitter"), F.lit("")), F.lit("|"),
        F.col("url"), F.lit("|"),
        F.coalesce(F.col("rating").cast("double").cast("string"), F.lit("")),
    )
    messages = checked.where(F.col("reason").isNull()).select(F.encode(text, "UTF-8").alias("value"))
    return messages, checked.where(F.col("reason").isNotNull())


def publish_ratings(
    ratings: DataFrame, path: str | None = None, kafka_options: dict | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Write one message per accepted rating; returns the rejected rows, and appends them to ``rejects_path`` if given.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) messages go to
    Kafka (the connector must be on the classpath); otherwise they are appended
    as Parquet under ``path``.
    """
    if not (path or kafka_options):
        raise ValueError("give a path or Kafka options")
    with computed_once(ratings) as rows:
        messages, rejected = encode_ratings(rows)
        if kafka_options:
            messages.write.format("kafka").options(**kafka_options).save()
        else:
            messages.write.mode("append").parquet(path)
        if rejects_path:
            rejected.write.mode("append").parquet(rejects_path)
    return encode_ratings(ratings)[1]


# ---------------------------------------------------------------- consume


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the topic's landed layout."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        "value",
    )


def read_topic_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """The landed topic as a stream of Parquet files with a declared schema."""
    reader = spark.readStream.schema(RATING_MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``reason`` (NULL when accepted)."""
    text = F.col("value").cast("string")
    parts = F.split(text, r"\|", -1)
    rating_text = F.get(parts, 4)
    rating = F.when(rating_text.rlike(NUMBER_REGEX), rating_text.try_cast("double"))
    decoded = messages.select(
        *[c for c in messages.columns if c != "value"],
        F.is_valid_utf8(text).alias("_utf8"),
        F.size(parts).alias("_fields"),
        F.get(parts, 0).alias("uuid"),
        F.get(parts, 1).alias("item_name"),
        F.nullif(F.get(parts, 2), F.lit("")).alias("twitter"),
        F.get(parts, 3).alias("url"),
        rating_text.alias("_rating_text"),
        rating.alias("rating"),
    )
    bad_rating = (F.col("_rating_text") != "") & (
        F.col("rating").isNull() | F.isnan("rating") | (F.abs("rating") == float("inf"))
    )
    reason = first_failing(
        [
            (~F.col("_utf8"), "invalid_utf8"),
            (F.col("_fields") != 5, "field_count"),
            (bad_rating, "bad_rating"),
        ]
    )
    return (
        decoded.withColumn("reason", reason)
        .withColumn("rating", F.when(F.col("_rating_text") != "", F.col("rating")))
        .drop("_utf8", "_fields", "_rating_text")
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset): redelivered copies collapse."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def consume_ratings(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` over the distinct messages of the topic."""
    decoded = decode_messages(distinct_messages(messages))
    accepted = decoded.where(F.col("reason").isNull()).drop("reason")
    rejected = decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason")
    return accepted, rejected


SERVING_ORDER = ("msg_time", *MESSAGE_KEY)


def serving_latest_rating(accepted: DataFrame) -> DataFrame:
    """The newest consumed rating per uuid (latest msg_time, then partition, then offset).

    The key columns are kept so that later batches can be upserted with the
    same rule; applying batches in any order or split gives the same table.
    """
    cols = accepted.select("uuid", "item_name", "twitter", "url", "rating", *SERVING_ORDER)
    return latest_by_key(cols, ["uuid"], SERVING_ORDER)


# ---------------------------------------------------------------- stream to the serving table


def route_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with one ``reason``: the first failing decode or serving check."""
    decoded = decode_messages(messages)
    return decoded.withColumn("reason", F.coalesce(F.col("reason"), first_failing(serving.ratings_checks())))


def _file_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_ratings_to_table(
    messages: DataFrame, serving_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
):
    """Continuously append consumed ratings to the serving table; returns the two ``StreamingQuery``s.

    Redelivered offsets are dropped by streaming deduplication on the message
    key (state kept in the checkpoint). Accepted rows go to the serving table
    and rejected messages, with their reason, to the rejects table, each
    through Spark's file sink, which commits every micro-batch exactly once:
    stopping and restarting at any point neither loses nor repeats a row.
    """
    keep_stream_state_on_disk(messages.sparkSession)
    routed = route_messages(messages.dropDuplicates(list(MESSAGE_KEY)))
    accepted = serving.to_serving_rows(routed, extra=MESSAGE_KEY)
    rejected = routed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason")
    return [
        _file_stream(accepted, serving_path, f"{checkpoint}/serving", available_now),
        _file_stream(rejected, rejects_path, f"{checkpoint}/rejects", available_now),
    ]


def stream_ratings_to_database(
    messages: DataFrame, url: str, table: str, properties: dict, rejects_path: str, checkpoint: str
):
    """Continuously append consumed ratings to a database table over JDBC; returns the ``StreamingQuery``.

    A batch that fails halfway is delivered again, so a row can arrive twice;
    readers take the newest row per item. Rejected messages go to ``rejects_path``.
    """
    keep_stream_state_on_disk(messages.sparkSession)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        serving.to_serving_rows(batch).write.jdbc(url, table, mode="append", properties=properties)
        batch.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason").write.mode("append").parquet(rejects_path)

    routed = route_messages(messages.dropDuplicates(list(MESSAGE_KEY)))
    return routed.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).start()

"""Secrets in texts: known forms, and strings that look random.

Known forms are patterns. Other secrets give themselves away by their letters: Markov
models of random strings, one for each alphabet, are compared with one of ordinary
strings by the log likelihood ratio of each long string. The models do not depend on
the texts, so many secrets in them hide none. Everything is a column expression.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.llm import string_samples
from traction.session import scratch_path

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEYWORD = "(?i)passw|secret|token|api_?key"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
LONG_STRING = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
LEAST_ASSIGNED = 6
KINDS = ["assign", "access", "hex", "random"]  # also the order of spans with one start
CODES = 128
LEAST_LOG_RATIO = 12.0


def spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """All matches from left to right: ``start``, ``kind``, ``stop`` (code points) and the ``value`` of a group."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.transform(found, F.length)
    steps = F.zip_with(between, lengths, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    empty = F.array().cast("array<int>")
    stops = F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("stops")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + s["size"]).alias("at"), F.array_append(a["stops"], a["at"] + s["gap"] + s["size"]).alias("stops")
        ),
        lambda a: a["stops"],
    )
    ends = F.zip_with(stops, lengths, lambda stop, size: F.struct(stop.alias("stop"), size.alias("size")))
    return F.zip_with(ends, values, lambda end, value: F.struct(
        (end["stop"] - end["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end["stop"].alias("stop"), value.alias("value")
    ))


SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"


def found_strings(docs: DataFrame, folder: str) -> DataFrame:
    """Store and return ``doc_id``, ``known`` (spans of known forms) and ``long`` (other long strings) of every row."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPANS)
    assigned = F.filter(spans(text, ASSIGNED, "assign", 2), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED)
    known = F.array_sort(F.concat(
        F.when(text.rlike(KEYWORD), assigned).otherwise(none),
        F.when(F.contains(text, F.lit("AKIA")), spans(text, ACCESS_KEY, "access")).otherwise(none),
        F.when(text.rlike(HEX), spans(text, HEX, "hex")).otherwise(none),
    ))
    long = F.when(text.rlike(LONG_STRING), spans(text, LONG_STRING, "random")).otherwise(none)
    apart = F.filter("long", lambda s: ~F.exists("known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])))
    docs.select("doc_id", known.alias("known"), long.alias("long")).select("doc_id", "known", apart.alias("long")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def labelled_samples(spark: SparkSession, alphabet: str) -> DataFrame:
    """``value`` and ``random``: random strings over ``alphabet``, and ordinary ones."""
    values = [string_samples.ordinary_strings(), string_samples.random_strings(alphabet)]
    columns = {"value": values[0] + values[1], "random": [False] * len(values[0]) + [True] * len(values[1])}
    return spark.createDataFrame(pa.table(columns))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c) % CODES)


def _steps(codes: Column) -> Column:
    """Each character with the one before it, as one number."""
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * CODES + b)


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log ratio of its probabilities in random and in ordinary strings.

    ``samples`` has the columns ``value`` and ``random``. One is added to each count.
    """
    steps = samples.where("length(value) > 1").select("random", F.explode(_steps(_codes(F.col("value")))).alias("step"))
    counts = [{}, {}]
    for random, step, n in steps.groupBy("random", "step").count().collect():  # two tables of 128 x 128 at most
        counts[random][step] = n
    logs = []
    for table in counts:
        before = [sum(table.get(a * CODES + b, 0) for b in range(CODES)) for a in range(CODES)]
        logs.append([math.log((table.get(k, 0) + 1) / (before[k // CODES] + CODES)) for k in range(CODES * CODES)])
    return [round(random - ordinary, 4) for ordinary, random in zip(*logs, strict=True)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier the random strings' model makes ``value``."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")  # folded to one constant by the optimiser
    return F.aggregate(_steps(_codes(value)), F.lit(0.0), lambda total, step: total + F.get(table, step))


def find_secrets(docs: DataFrame, least_log_ratio: float = LEAST_LOG_RATIO) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``stop``, ``value``), in order, of every row of ``docs``.

    ``kind`` is a position in ``KINDS``. Null texts have no spans. A long string
    is found if the model of any alphabet makes it likelier by ``least_log_ratio``.
    """
    found = found_strings(docs, scratch_path(docs.sparkSession, "strings"))
    models = [train(labelled_samples(docs.sparkSession, alphabet)) for alphabet in string_samples.ALPHABETS]
    random = F.filter("long", lambda s: F.greatest(*[log_ratio(s["value"], m) for m in models]) >= least_log_ratio)
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

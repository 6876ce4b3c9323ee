"""Token counts of whole texts, without encoding most of their words.

Most words of a text are vocabulary entries. Whether an entry, standing alone,
encodes as exactly one token is a property of the tokenizer, so it is proved
once before any text is read. Pre-tokens found in that set count one; only the
others are merged.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.llm.pretokens import PLAIN, PretokenTable, slices


class TokenCounter(PretokenTable):
    """Texts to numbers of tokens. ``whole``: pre-tokens known to be one token."""

    def __init__(self, definition: str, whole: frozenset[str] = frozenset()):
        super().__init__(definition, len)
        self.update(dict.fromkeys(whole, 1))
        self.max_entries += len(whole)

    joined = staticmethod(sum)

    def count(self, text: str | None) -> int:
        return sum(self.parts(text or ""))


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode, alone, as one token."""
    table = TokenCounter(definition)
    if table.pattern is None:
        return frozenset()
    found = set()
    for token in range(table.tokenizer.get_vocab_size(with_added_tokens=False)):
        text = table.tokenizer.decode([token], skip_special_tokens=False)
        if PLAIN.fullmatch(text) and table.pattern.findall(text) == [text] and len(table.merged(text)) == 1:
            found.add(text)
    return frozenset(found)


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are
    ignored), repeated rows and null ids included. A null text counts as empty.
    Nothing is shuffled; the vocabulary, bounded by the tokenizer, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))
    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long")

    def counted(batches):
        counter = _counter(*shared.value)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            tokens = pa.array([counter.count(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)

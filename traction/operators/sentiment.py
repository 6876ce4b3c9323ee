"""Opinion scoring of post texts with a replaceable lexicon.

A post's score counts positive and negative lexicon entries in its text
(after Hu and Liu, "Mining and Summarizing Customer Reviews", KDD 2004)::

    sentiment = (pos - neg) / (pos + neg),   0.0 when pos + neg = 0

Texts and entries are lower-cased and split into word tokens (runs of
Unicode letters, digits and ``_``). An entry of several words matches a run
of consecutive tokens; matches may overlap, so in ``not bad`` both the phrase
and ``bad`` count. Repeated ``(entry, polarity)`` pairs count once; a word
listed with both polarities counts on both sides.

A text is split into tokens once, and the tokens are looked up among the
phrases. Scoring is then an expression over a
single row: no join and no shuffle, alike for tables and streams and for lexicons
of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.text import word_tokens


def lexicon_entries(opinion_words: DataFrame) -> DataFrame:
    """Distinct ``(phrase, n, polarity)``: entries as space-joined word tokens."""
    toks = word_tokens("word")
    return (
        opinion_words.select(toks.alias("toks"), F.col("polarity").cast("int").alias("polarity"))
        .where((F.size("toks") > 0) & F.col("polarity").isin(1, -1))
        .select(F.array_join("toks", " ").alias("phrase"), F.size("toks").alias("n"), "polarity")
        .distinct()
    )


@dataclass(frozen=True)
class Lexicon:
    """The opinion phrases of either polarity."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]


def load_lexicon(opinion_words: DataFrame) -> Lexicon:
    """Read the lexicon: a dictionary, which grows with the language and not with the posts."""
    rows = lexicon_entries(opinion_words).collect()
    pos = tuple(sorted(r.phrase for r in rows if r.polarity == 1))
    neg = tuple(sorted(r.phrase for r in rows if r.polarity == -1))
    return Lexicon(pos, neg)


def _count(tokens: Column, phrases: tuple[str, ...]) -> Column:
    """How often any of ``phrases`` starts at one of the ``tokens``."""
    by_length: dict[int, list[str]] = {}
    for p in phrases:
        by_length.setdefault(len(p.split(" ")), []).append(p)
    total = F.lit(0).cast("bigint")
    for n, found in sorted(by_length.items()):
        if n == 1:
            hits = F.filter(tokens, lambda t: t.isin(found))
        else:  # most tokens start no phrase, so few are joined to their successors
            firsts = sorted({p.split(" ")[0] for p in found})
            hits = F.filter(
                tokens, lambda t, i: t.isin(firsts) & F.array_join(F.slice(tokens, i + 1, n), " ").isin(found)
            )
        total = total + F.coalesce(F.array_size(hits), F.lit(0)).cast("bigint")
    return total


def opinion_counts(tokens: Column, lexicon: Lexicon) -> tuple[Column, Column]:
    """``(pos_count, neg_count)`` of a column of word tokens as pure expressions (0 for NULL)."""
    return _count(tokens, lexicon.positive), _count(tokens, lexicon.negative)


def sentiment_from_counts(pos: Column, neg: Column) -> Column:
    """(pos - neg) / (pos + neg), and 0.0 when there is no match."""
    total = pos + neg
    return F.when(total == 0, F.lit(0.0)).otherwise((pos - neg).cast("double") / total)


def score_texts(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``pos_count, neg_count, sentiment`` per row."""
    pos, neg = opinion_counts(F.col("_tokens"), lexicon)
    counted = df.withColumn("_tokens", word_tokens(text_col)).withColumns({"pos_count": pos, "neg_count": neg})
    return counted.drop("_tokens").withColumn(
        "sentiment", sentiment_from_counts(F.col("pos_count"), F.col("neg_count"))
    )


def score_sentiment(df: DataFrame, opinion_words: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pos_count, neg_count, sentiment`` to every row of ``df``."""
    return score_texts(df, load_lexicon(opinion_words), text_col)

"""Tokenising post texts.

Two token rules are used:

* handle tokens, for finding which item handles a post names: maximal runs of
  ``a-z``, ``0-9`` and ``_`` in the lower-cased text, so ``@Handle`` and
  ``handle`` match while ``h1`` does not match inside ``h12``;
* word tokens, for opinion scoring: maximal runs of Unicode letters, digits
  and ``_`` in the lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HANDLE_TOKEN_REGEX = r"[a-z0-9_]+"
WORD_TOKEN_REGEX = r"[\p{L}\p{Nd}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def handle_tokens(text: Column | str, distinct: bool = True) -> Column:
    """Array of handle tokens of a text (distinct by default)."""
    toks = F.regexp_extract_all(F.lower(_col(text)), F.lit(HANDLE_TOKEN_REGEX), 0)
    return F.array_distinct(toks) if distinct else toks


def word_tokens(text: Column | str) -> Column:
    """Array of word tokens of a text, in order; NULL for a NULL text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN_REGEX), 0)

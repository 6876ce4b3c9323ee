"""Column-level building blocks: dates, text tokens, keys and lexicon scoring.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and needs no Python worker.
"""

from traction.functions.dates import (
    SENTINEL_DATE,
    days_between,
    sentinel_date,
    social_date,
    social_timestamp,
    utc_date,
)
from traction.functions.text import handle_tokens, word_tokens

__all__ = [
    "SENTINEL_DATE",
    "days_between",
    "sentinel_date",
    "handle_tokens",
    "social_date",
    "social_timestamp",
    "utc_date",
    "word_tokens",
]

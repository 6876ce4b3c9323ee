import pytest

from tests.oracle import assert_same, duck
from traction.operators import scoring
from traction.plans import queries

CASES = [
    ("rate_items", scoring.RATE_ITEMS_SQL, ["uuid"]),
    ("rating_features", scoring.RATING_FEATURES_SQL, ["uuid"]),
    ("profile_first", scoring.PROFILE_FIRST_SQL, ["uuid"]),
    ("statuses_sum", scoring.STATUSES_SUM_SQL, ["uuid"]),
    ("sentiment_avg", scoring.SENTIMENT_AVG_SQL, ["uuid"]),
    ("mention_count", scoring.MENTION_COUNT_SQL, ["uuid"]),
    ("mention_count_recent", scoring.MENTION_COUNT_RECENT_SQL, ["uuid"]),
    ("mentions_limit", scoring.MENTIONS_LIMIT_SQL, None),
    ("rate_items_capped_mentions", scoring.RATE_ITEMS_CAPPED_MENTIONS_SQL, ["uuid"]),
    ("rate_items_latest_snapshot", scoring.RATE_ITEMS_LATEST_SNAPSHOT_SQL, ["uuid"]),
    ("rate_items_missing_sentiment_zero", scoring.RATE_ITEMS_MISSING_SENTIMENT_ZERO_SQL, ["uuid"]),
    ("top_rated_items", scoring.TOP_RATED_ITEMS_SQL, ["rank"]),
    ("item_coverage_report", scoring.ITEM_COVERAGE_REPORT_SQL, ["item_type"]),
    ("ratings_by_item_type", scoring.RATINGS_BY_ITEM_TYPE_SQL, ["item_type"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, name, sql, key):
    base = request.getfixturevalue(which)
    got = getattr(queries, name)(spark, base)
    assert_same(got, duck(base, sql))

"""Similar names, the rating's forecast of sales, consolidated projects and streamed ratings against plain Python."""

import datetime
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from traction.operators import names, scoring
from traction.operators.sentiment import score_sentiment
from traction.plans import queries


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(spark, base, name):
    return queries.load(spark, base, name).collect()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def close(found, most=2):
    found = sorted(found)
    return {
        (a, b, d) for i, a in enumerate(found) for b in found[i + 1 :]
        if abs(len(a) - len(b)) <= most and (d := edits(a, b)) <= most
    }


def plain(name):
    name = re.sub(r"\s*#\s*[0-9]+\s*$", "", (name or "").lower())
    return "".join(c for c in name if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def test_similar_project_names(spark, base):
    project = {r.uuid: r.project_id for r in queries.resolve_projects(spark, base).collect()}
    members = defaultdict(list)
    for r in rows(spark, base, "nft_items"):
        if len(plain(r.item_name)) >= 8:
            members[plain(r.item_name)].append(project[r.uuid])
    want = {(a, b, d, len(members[a]), len(members[b]), bool(set(members[a]) & set(members[b]))) for a, b, d in close(members)}
    got = [tuple(r) for r in queries.similar_project_names(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("long", [0, 11, 40])
def test_no_pair_of_similar_names_is_missed(spark, long):
    """Random edits at all places; every length is searched both by remainders and by thirds."""
    rng = random.Random(7)
    made = set()
    for _ in range(60):
        name = "".join(rng.choice("abé1") for _ in range(rng.randint(9, 16)))
        made.add(name)
        for _ in range(4):
            text = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
            made.add("".join(text))
    df = spark.createDataFrame([(n,) for n in made], "name string")
    got = [tuple(r) for r in names.similar_pairs(df, long).collect()]
    assert len(got) == len(set(got)) and set(got) == close(made)


def mean_ranks(values, apart):
    order = sorted(range(len(values)), key=values.__getitem__)
    found, start = [0.0] * len(values), 0
    for i in range(1, len(order) + 1):
        if i == len(order) or values[order[i]] - values[order[i - 1]] >= apart:
            for k in order[start:i]:
                found[k] = (start + 1 + i) / 2
            start = i
    return found


def low(value):
    """Sorts NULL below every value."""
    return value is not None, value


def test_consolidate_projects(spark, base):
    project = {r.uuid: r.project_id for r in queries.resolve_projects(spark, base).collect()}
    items = {r.uuid: r for r in rows(spark, base, "nft_items")}
    kept = {"profiles": {}, "mentions": {}, "statuses": {}}
    for table, found in kept.items():
        for r in rows(spark, base, table):
            if r.uuid in project:
                key = (project[r.uuid], r.twitter_user_id, r.run_id) if table == "profiles" else (project[r.uuid], r.post_id)
                order = tuple(map(low, (r.twitter_followers_count, r.twitter_statuses_count, r.twitter_reg_date) if table == "profiles"
                                  else (r.twit_creation_date, r.twit_sentiment) if table == "mentions" else (0,)))
                if key not in found or order > found[key][0]:
                    found[key] = order, r
    counts = {table: Counter(key[0] for key in found) for table, found in kept.items()}
    size = Counter(project.values())
    got = queries.consolidate_projects(spark, base).collect()
    assert {r.project_id for r in got} == set(size) and len(got) == len(size)
    for r in got:
        first = items[r.project_id]
        assert (r.item_name, r.twitter, r.project_url) == (first.item_name, first.twitter, first.project_url)
        assert (r["items"], r.profiles, r.mentions, r.statuses) == (size[r.project_id], *(counts[t][r.project_id] for t in kept))
    moved = {t: spark.createDataFrame([(r.asDict() | {"uuid": k[0]}) for k, (_, r) in kept[t].items()], queries.load(spark, base, t).schema) for t in ("profiles", "mentions")}
    want = {r.uuid: r.rating for r in scoring.rate_items(queries.load(spark, base, "nft_items"), moved["profiles"], moved["mentions"], snapshot="latest").collect()}
    for r in got:
        assert r.rating == (None if want[r.project_id] is None else pytest.approx(want[r.project_id]))

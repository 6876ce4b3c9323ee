"""Listing and marketplace extraction checked against plain-Python parsers.

The parsers below follow the stated rules with string operations and the
``json`` module, independently of the Spark regular expressions.
"""

import json
import os

import duckdb
import pytest
from traction.plans import queries

ROW_OPEN = '<tr class="text-left text-gray-800">'
TITLE_OPEN = '<div class="text-lg font-bold text-pink-700 dark:text-gray-300"'


def _rows(html):
    out, at = [], 0
    while True:
        i = html.find(ROW_OPEN, at)
        if i < 0:
            return out
        j = html.find("</tr>", i)
        out.append(html[i + len(ROW_OPEN): j])
        at = j


def _div_at(row, start):
    end = row.find("</div>", start)
    return row[start: end + len("</div>")] if end >= 0 else None


def _styled_divs(row):
    divs, at = [], 0
    while True:
        i = row.find("<div", at)
        if i < 0:
            return divs
        tag_end = row.find(">", i)
        tag = row[i: tag_end + 1]
        if ' style="max-width: 600px;"' in tag:
            divs.append(_div_at(row, i))
        at = i + 4


def _between(text, start_marker, end_marker):
    i = text.find(start_marker)
    if i < 0:
        return None
    j = text.find(end_marker, i + len(start_marker))
    if j < 0:
        return None
    return text[i + len(start_marker): j]


def _hrefs(row):
    out, at = [], 0
    while True:
        i = row.find("<a ", at)
        if i < 0:
            return out
        tag = row[i: row.find(">", i) + 1]
        h = tag.find('href="')
        if h >= 0:
            out.append(tag[h + 6: tag.find('"', h + 6)])
        at = i + 2


def brute_listings(html):
    for pos, row in enumerate(_rows(html)):
        t = row.find(TITLE_OPEN)
        name = None
        if t >= 0:
            name = _between(_div_at(row, t), '600px;">\n\t\t\t', "<!--")
        styled = _styled_divs(row)
        desc = ""
        if len(styled) >= 2 and styled[1] is not None:
            found = _between(styled[1], '600px;">\n\t\t\t\t', "\n\t\t\t</div")
            desc = found if found is not None else ""
        yield pos, name, desc, _hrefs(row)


def brute_links(hrefs):
    discord = twitter = site = None
    for h in hrefs:
        if "discord" in h:
            discord = h
        elif "twitter" in h:
            twitter = h.split("twitter.com/")[1] if "twitter.com/" in h else None
        else:
            site = h
    return discord, twitter, site


def _pages(base):
    path = os.path.join(base, "listing_pages.parquet")
    return duckdb.sql(f"SELECT page_id, html FROM '{path}'").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listing_extract_and_links(spark, request, which):
    base = request.getfixturevalue(which)
    want_rows, want_links = {}, {}
    for page_id, html in _pages(base):
        for pos, name, desc, hrefs in brute_listings(html):
            want_rows[(page_id, pos)] = (name, desc, tuple(hrefs))
            want_links[(page_id, pos)] = brute_links(hrefs)
    got = {
        (r.page_id, r.pos): (r.item_name, r.description, tuple(r.hrefs))
        for r in queries.listing_extract(spark, base).collect()
    }
    assert got == want_rows
    links = {(r.page_id, r.pos): (r.discord, r.twitter, r.project_url) for r in queries.listing_links(spark, base).collect()}
    assert links == want_links


def test_link_carry_forward_fills_from_rows_above(spark, odd):
    links = {(r.page_id, r.pos): r for r in queries.listing_links(spark, odd).collect()}
    filled = {(r.page_id, r.pos): r for r in queries.link_carry_forward(spark, odd).collect()}
    assert filled.keys() == links.keys()
    for (page, pos), row in filled.items():
        for col in ("discord", "twitter", "project_url"):
            expect = None
            for p in range(pos, -1, -1):
                value = getattr(links[(page, p)], col) if (page, p) in links else None
                if value is not None:
                    expect = value
                    break
            assert getattr(row, col) == expect


def test_listing_handles_clean(spark, odd):
    for r in queries.listing_handles_clean(spark, odd).collect():
        if r.raw_handle is None:
            assert r.handle is None
            continue
        cut = r.raw_handle
        for ch in "?/#":
            cut = cut.split(ch)[0]
        assert r.handle == (cut or None)


def _json_field(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def brute_assets(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("assets"), list):
        return None
    out = []
    for pos, a in enumerate(doc["assets"]):
        a = a or {}
        coll = a.get("collection") or {}
        contract = a.get("asset_contract") or {}
        out.append((
            pos,
            _json_field(a.get("name")),
            _json_field(a.get("description")),
            _json_field(a.get("permalink")),
            _json_field(coll.get("twitter_username")),
            _json_field(contract.get("address")),
            _json_field(contract.get("created_date")),
        ))
    return out


def _invalid_date(text):
    import datetime

    try:
        datetime.date.fromisoformat(text)
        return False
    except ValueError:
        return True

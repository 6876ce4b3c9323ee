"""Exact round trips: seed rows rendered to pages or responses, then extracted again."""

import json

from traction.operators import listings

ROW = (
    '<tr class="text-left text-gray-800"><td>{title}{desc}</td><td>{links}</td></tr>'
)
TITLE = '<div class="text-lg font-bold text-pink-700 dark:text-gray-300" style="max-width: 600px;">\n\t\t\t{name}<!----></div>'
DESC = '<div style="max-width: 600px;">\n\t\t\t\t{description}\n\t\t\t</div>'
LINK = '<a href="{href}" target="_blank">link</a>'

# Made-up listings for the test, with the awkward cases the pages hold.
SEED = [
    ("Plain Punks", "A plain description.", ["https://discord.gg/abc", "https://twitter.com/plainpunks", "https://plain.example/"]),
    ("It's Apes ", "Trailing space and apostrophe's here ", ["https://twitter.com/ApesHQ?s=21"]),
    ("Frosty &amp; Friends", "", ["https://discord.com/invite/x", "https://twitter.com/one", "https://twitter.com/two"]),
    (None, "Nameless row", ["https://twitter.example/nope", "http://discord.gg/y"]),
    ("Ünïcode ドラゴン", None, []),
    ("Discord twitter mix", "x", ["https://discord.com/twitter-bridge", "https://site.example/twitter.com/z"]),
]


def _render(rows):
    parts = ['<table><tr class="text-left text-gray-600"><th>Name</th></tr>']
    for name, description, hrefs in rows:
        title = "" if name is None else TITLE.format(name=name)
        desc = "" if description is None else DESC.format(description=description)
        links = "".join(LINK.format(href=h) for h in hrefs)
        parts.append(ROW.format(title=title, desc=desc, links=links))
        parts.append('<tr class="text-left text-gray-500"><td><div>Sponsored</div><a href="https://ads.example/">ad</a></td></tr>')
    return "\n".join(parts) + "</table>"


def test_listing_round_trip(spark):
    pages = spark.createDataFrame([(1, _render(SEED)), (2, _render(SEED[::-1]))], "page_id long, html string")
    got = {(r.page_id, r.pos): r for r in listings.listing_extract(pages).collect()}
    links = {(r.page_id, r.pos): r for r in listings.listing_links(listings.listing_extract(pages)).collect()}
    assert len(got) == 2 * len(SEED)
    for page_id, rows in ((1, SEED), (2, SEED[::-1])):
        for pos, (name, description, hrefs) in enumerate(rows):
            row = got[(page_id, pos)]
            assert row.item_name == name
            # The description is the second div styled like the title; a row
            # without a title div has no second one, so its description is ''.
            assert row.description == (description if name is not None and description is not None else "")
            assert row.hrefs == hrefs
            discord = [h for h in hrefs if "discord" in h]
            twitter = [h for h in hrefs if "discord" not in h and "twitter" in h]
            site = [h for h in hrefs if "discord" not in h and "twitter" not in h]
            link = links[(page_id, pos)]
            assert link.discord == (discord[-1] if discord else None)
            assert link.project_url == (site[-1] if site else None)
            handle = twitter[-1].split("twitter.com/")[1] if twitter and "twitter.com/" in twitter[-1] else None
            assert link.twitter == handle


# Made-up assets for the test: blanks, NULLs, escapes, extra keys and a bad date.
ASSETS = [
    {"name": "A #1", "description": "d", "permalink": "https://m.example/1",
     "collection": {"twitter_username": "coll_a", "slug": "a"},
     "asset_contract": {"address": "0xabc", "created_date": "2023-12-01T10:00:00.000000"}, "traits": [1, 2]},
    {"name": "", "description": None, "permalink": "https://m.example/2",
     "collection": {"twitter_username": "coll_a"}, "asset_contract": {"address": "0xabc", "created_date": None}},
    {"name": "   ", "permalink": "https://m.example/3", "collection": {"twitter_username": "   "},
     "asset_contract": {"address": "0xdef", "created_date": "2023-02-30T00:00:00"}},
    {"name": "Ünï é \"quoted\"", "description": "line\nbreak", "permalink": None,
     "collection": None, "asset_contract": None},
]

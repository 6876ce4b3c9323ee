"""Optional behaviours: link inheritance, handle clean-up, asset quota and age, the catalogue."""

import datetime

from traction.operators import listings
from traction.plans import queries


def test_listing_items_can_inherit_links_and_clean_handles(spark, odd):
    extracted = listings.listing_extract(queries.load(spark, odd, "listing_pages"))
    plain = {(r.page_id, r.pos): r for r in listings.listing_items(extracted).collect()}
    carried = {(r.page_id, r.pos): r for r in queries.link_carry_forward(spark, odd).collect()}
    inherited = listings.listing_items(extracted, carry_links=True, clean_handles=True).collect()
    assert len(inherited) == len(plain)
    for r in inherited:
        key = (r.page_id, r.pos)
        assert r.discord == carried[key].discord
        assert r.project_url == carried[key].project_url
        raw = carried[key].twitter
        want = None if raw is None else (raw.split("?")[0].split("/")[0].split("#")[0] or None)
        assert r.twitter == want
        assert r.item_name == plain[key].item_name


def test_command_line_writes_a_new_output(sf0001, tmp_path):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq

    out = tmp_path / "ratings"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "traction.plans.cli", "query", "rate_items", "--tables", sf0001, "--out", str(out)],
        env=env, capture_output=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.num_rows == pq.read_table(os.path.join(sf0001, "nft_items.parquet")).num_rows
    assert table.column_names == ["uuid", "item_name", "twitter", "project_url", "rating"]

"""Jobs that run again, and inputs at the edges of their formats."""

from pyspark.sql import functions as F

from traction.operators.listings import listing_extract
from traction.streaming import messages


def test_listing_rows_with_other_attributes(spark):
    html = '<tr id="x" class="text-left text-gray-800" data-n="1"><a data-href="no" href="yes">s</a></tr>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.hrefs for r in listing_extract(pages).collect()] == [["yes"]]


def test_a_rating_may_not_end_in_a_line_break(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\n",)], "text string")
    assert [r[0] for r in texts.select(F.col("text").rlike(messages.NUMBER_REGEX)).collect()] == [True, False]

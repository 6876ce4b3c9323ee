"""Listing discovery: cut project listings out of captured listing pages.

A listing page holds one ``<tr class="text-left text-gray-800">`` row per
project: a title ``div`` ending in ``<!---->``, an optional description
``div``, then links to the project's chat invite, social profile and site.
The patterns follow the page's markup byte for byte, so texts keep their
entities, apostrophes and trailing blanks exactly as captured.

Every step is a column expression over the page (``regexp_extract_all`` and
``posexplode``), so pages are cut in parallel with no shuffle; only the
optional link inheritance (``link_carry_forward``) shuffles, by page and
block of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.operators.windows import fill_forward


@dataclass(frozen=True)
class ListingMarkup:
    """The markup that marks listing rows and their fields on a captured page."""

    # A listing row; group 1 is its inner HTML.
    row: str = r'(?s)<tr(?=\s)(?=[^>]*\sclass="text-left text-gray-800")[^>]*>(.*?)</tr>'
    # The title div, start tag to first closing tag.
    title_div: str = r'(?s)<div class="text-lg font-bold text-pink-700 dark:text-gray-300"[^>]*>.*?</div>'
    # The name inside the title div: after the tag end, a newline and three tabs, up to a comment.
    name: str = '(?s)600px;">\n\t\t\t(.*?)<!--'
    # Divs styled exactly "max-width: 600px;"; the description is the second one.
    styled_div: str = r'(?s)<div\b[^>]*\sstyle="max-width: 600px;"[^>]*>.*?</div>'
    # The description inside its div: after a newline and four tabs, up to a newline, three tabs and the closing tag.
    description: str = '(?s)600px;">\n\t\t\t\t(.*?)\n\t\t\t</div'
    # The href of every anchor, in document order.
    href: str = r'<a(?=\s)[^>]*?\shref="([^"]*)"'


MARKUP = ListingMarkup()
LINK_COLUMNS = ("discord", "twitter", "project_url")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def listing_extract(pages: DataFrame, markup: ListingMarkup = MARKUP) -> DataFrame:
    """One row per listing row of every page: ``page_id, pos, item_name, description, hrefs``.

    ``item_name`` is NULL when the title div or its markers are missing;
    ``description`` is '' when there is no second styled div or marker.
    """
    rows = pages.select(
        "page_id",
        F.posexplode(F.regexp_extract_all("html", F.lit(markup.row), 1)).alias("pos", "row"),
    )
    title = F.regexp_extract("row", markup.title_div, 0)
    desc_div = F.try_element_at(F.regexp_extract_all("row", F.lit(markup.styled_div), 0), F.lit(2))
    return rows.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(title != "", _extract_or_null(title, markup.name)).alias("item_name"),
        F.coalesce(_extract_or_null(desc_div, markup.description), F.lit("")).alias("description"),
        F.regexp_extract_all("row", F.lit(markup.href), 1).alias("hrefs"),
    )


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def classify_links(hrefs: Column) -> tuple[Column, Column, Column]:
    """Discord link, Twitter handle and project URL of a row's links (last of each class wins).

    A link containing ``discord`` is a chat link; else one containing ``twitter``
    is a social link, whose handle is the text after its first ``twitter.com/``
    (NULL when absent); anything else is the project site. Case-sensitive.
    """
    discord = _last(F.filter(hrefs, lambda h: h.contains("discord")))
    twitter_link = _last(F.filter(hrefs, lambda h: ~h.contains("discord") & h.contains("twitter")))
    twitter = F.get(F.split(twitter_link, r"twitter\.com/"), 1)
    site = _last(F.filter(hrefs, lambda h: ~h.contains("discord") & ~h.contains("twitter")))
    return discord, twitter, site


def listing_links(listings: DataFrame) -> DataFrame:
    """``page_id, pos, discord, twitter, project_url`` per listing row; nothing inherited."""
    discord, twitter, site = classify_links(F.col("hrefs"))
    return listings.select(
        "page_id", "pos", discord.alias("discord"), twitter.alias("twitter"), site.alias("project_url")
    )


def link_carry_forward(links: DataFrame) -> DataFrame:
    """Fill a row's missing link with the nearest one above it on the same page.

    Values never cross pages. The fill runs in blocks of consecutive rows, so
    even a page holding a large share of all listings is filled in parallel.
    """
    return fill_forward(
        links.select("page_id", "pos", "discord", "twitter", "project_url"),
        ["page_id"],
        "pos",
        LINK_COLUMNS,
    )


def clean_handle(raw: Column) -> Column:
    """A handle cut before its first '?', '/' or '#'; NULL when nothing is left."""
    cut = F.regexp_extract(raw, r"^([^?/#]*)", 1)
    return F.when(raw.isNotNull() & (cut != ""), cut)


def listing_handles_clean(links: DataFrame) -> DataFrame:
    """Each listing row's raw handle and its cleaned form."""
    return links.select(
        "page_id", "pos", F.col("twitter").alias("raw_handle"), clean_handle(F.col("twitter")).alias("handle")
    )


def listing_items(listings: DataFrame, carry_links: bool = False, clean_handles: bool = False) -> DataFrame:
    """Listing rows shaped as items of type '1' (token and registration date NULL).

    ``carry_links`` fills missing links from the row above (the original
    scraper's behaviour); ``clean_handles`` strips query strings from handles.
    """
    discord, twitter, site = classify_links(F.col("hrefs"))
    shaped = listings.select(
        "page_id",
        "pos",
        "item_name",
        "description",
        discord.alias("discord"),
        twitter.alias("twitter"),
        site.alias("project_url"),
    )
    if carry_links:
        shaped = fill_forward(shaped, ["page_id"], "pos", LINK_COLUMNS)
    if clean_handles:
        shaped = shaped.withColumn("twitter", clean_handle(F.col("twitter")))
    return shaped.select(
        "page_id",
        "pos",
        "item_name",
        F.lit("1").alias("item_type"),
        "description",
        "twitter",
        "project_url",
        "discord",
        F.lit(None).cast("string").alias("item_token"),
        F.lit(None).cast("date").alias("project_reg_date"),
    )

"""Account influence: PageRank over the who-mentions-whom graph.

The notes behind the rating want two signals the stored tables never fill:
popular followers and mentions by influencers. Both need to know which
accounts are influential. Here an edge runs from a post's author to every
account the post names (by handle, the same token rule as search), weighted
by the number of distinct posts; PageRank over that graph scores accounts
that are named by accounts that are themselves named often.

Each iteration is one join of edges to ranks on the source account and one
grouped sum on the destination, both plain DataFrame operations; ranks are
cached per iteration and checkpointed every few iterations, so the lineage
stays short and a lost executor recomputes only a few iterations. Rank mass of accounts that name no
one is spread evenly, so ranks always sum to 1.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.functions.text import handle_tokens
from traction.operators.accounts import accounts_by_handle
from traction.operators.common import cut_lineage, join_few, latest_by_key

DAMPING = 0.85
ITERATIONS = 10


def mention_edges(posts: DataFrame, accounts: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """``src, dst, weight``: distinct posts by ``src`` naming account ``dst`` (no self edges).

    ``authors`` (``user_id, screen_name, fetched_at``) name the accounts of handles that
    no landed account has.
    """
    handles = accounts_by_handle(accounts).select("handle", F.col("id").alias("dst"))
    if authors is not None:
        seen = authors.select(F.lower("screen_name").alias("handle"), F.col("user_id").alias("dst"), "fetched_at")
        newest = latest_by_key(seen.where("handle IS NOT NULL AND dst IS NOT NULL"), ["handle"], ["fetched_at", "dst"])
        handles = handles.union(newest.select("handle", "dst").join(handles, "handle", "left_anti"))
    named = posts.select(
        "post_id", F.col("user_id").alias("src"), F.explode(handle_tokens(F.col("text"))).alias("handle")
    ).where(F.col("src").isNotNull())
    pairs = join_few(named, handles, "handle", "post_id").where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count_distinct("post_id").alias("weight"))


def pagerank(
    edges: DataFrame,
    accounts: DataFrame | None = None,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    checkpoint_every: int = 3,
) -> DataFrame:
    """``id, rank`` for every node of the weighted edge list and every id of ``accounts``.

    Each iteration's ranks are cached; every ``checkpoint_every`` iterations
    (and at the end) they are checkpointed, so a lost executor recomputes at
    most that many iterations.
    """
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    if accounts is not None:  # also those that neither name nor are named
        ends = ends.union(accounts.select("id").where("id IS NOT NULL"))
    nodes = cut_lineage(ends.distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = cut_lineage(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    )
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for step in range(1, iterations + 1):
        contrib = (
            links.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        # Mass that reached no one this round (from accounts naming no one) is
        # spread evenly; the total is a scalar subquery inside the same plan.
        passed = F.coalesce(contrib.agg(F.sum("inflow")).scalar(), F.lit(0.0))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * (F.lit(1.0) - passed)
        nxt = nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        previous = ranks
        if step % checkpoint_every == 0 or step == iterations:
            ranks = cut_lineage(nxt)
        else:
            ranks = nxt.persist(StorageLevel.MEMORY_AND_DISK)
            ranks.count()
        if previous.is_cached:
            previous.unpersist()
    return ranks


def influence_rank(posts: DataFrame, accounts: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS) -> DataFrame:
    """Accounts by influence: ``id, screen_name, rank, mentioned_by, mentions``, most influential first.

    ``mentioned_by`` counts distinct accounts naming the account, ``mentions``
    the distinct posts naming it. The order is a distributed range sort; no
    single task ever holds all accounts.
    """
    edges = cut_lineage(mention_edges(posts, accounts))
    ranks = pagerank(edges, accounts, damping, iterations)
    inbound = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("mentioned_by"), F.sum("weight").alias("mentions")
    )
    names = accounts.groupBy("id").agg(F.max_by("screen_name", "fetched_at").alias("screen_name"))
    ranked = ranks.join(inbound, "id", "left").join(names, "id", "left")
    return ranked.select(
        "id",
        "screen_name",
        "rank",
        F.coalesce("mentioned_by", F.lit(0)).cast("bigint").alias("mentioned_by"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
    ).orderBy(F.col("rank").desc(), F.col("id").asc())


# Accounts counted as influencers: the most influential by rank.
TOP_INFLUENCERS = 100


def influencer_mentions(
    items: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    top: int = TOP_INFLUENCERS,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    authors: DataFrame | None = None,
) -> DataFrame:
    """Per stored item: distinct landed posts naming its handle written by a top influencer.

    Influencers are the ``top`` accounts by PageRank over who names whom. The
    influencer set is a top-n (bounded by ``top``), so it is broadcast. Items without such
    posts get 0. This fills the stored ``twitter_popular_followers``-style
    signal with a measured value.
    """
    edges = cut_lineage(mention_edges(posts, accounts, authors))
    ranks = pagerank(edges, accounts, damping, iterations)
    leaders = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(top).select(F.col("id").alias("user_id"))
    handles = (
        items.where(F.col("twitter").isNotNull() & (F.col("twitter") != ""))
        .select(F.lower("twitter").alias("handle"))
        .distinct()
    )
    named = posts.select("post_id", "user_id", F.explode(handle_tokens(F.col("text"))).alias("handle"))
    by_leaders = join_few(named.join(F.broadcast(leaders), "user_id", "left_semi"), handles, "handle", "post_id")
    counts = by_leaders.groupBy("handle").agg(F.count_distinct("post_id").alias("influencer_posts"))
    return (
        items.select("uuid", "twitter", F.lower("twitter").alias("handle"))
        .join(counts, "handle", "left")
        .select("uuid", "twitter", F.coalesce("influencer_posts", F.lit(0)).cast("bigint").alias("influencer_posts"))
    )

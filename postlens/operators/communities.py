"""Communities of authors who mainly mention and retweet each other.

Authors are linked by the number of posts in which one mentions or retweets the
other.  Communities are sets with more links inside than chance would give
(modularity): every author repeatedly joins the neighbouring community to which
it is tied most strongly beyond chance, then communities are merged into single
nodes and the same goes on between them until none moves.  At last authors may move once
more, as some joined before their circle had formed.  A hub that everyone
mentions has many links by chance alone, so it doesn't hold circles together that
have little else in common, as it would in connected components.

Every step is a join and an aggregate over edges or nodes.  In each round only one
half of the nodes, chosen by a hash, may move, and of two that are alone only the one
with the larger label joins the other, so that neighbours don't swap places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import stored

# A level ends when fewer than one in so many nodes move, or after so many rounds.
STILL = 50
ROUNDS = 6


def author_ties(posts: DataFrame) -> DataFrame:
    """(src, dst, weight) between different authors, both ways: distinct posts that link them."""
    authored = posts.where(F.col("user.id").isNotNull())
    mentions = authored.select("id", F.col("user.id").alias("src"), F.explode(F.transform("userMentionEntities", lambda m: m["id"])).alias("dst"))
    authors = authored.groupBy(F.col("id").alias("original")).agg(F.max("user.id").alias("dst"))
    retweets = (
        authored.where(F.col("retweetedStatus.id").isNotNull())
        .select("id", F.col("user.id").alias("src"), F.col("retweetedStatus.id").alias("original"))
        .join(authors, "original")
        .select("id", "src", "dst")
    )
    pairs = mentions.unionByName(retweets).where("dst is not null and src != dst").distinct()
    one_way = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    back = one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return one_way.unionByName(back).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _settled(edges: DataFrame, state: DataFrame, total: int, rounds: int) -> DataFrame:
    """(node, degree, label): the community that each node moved to from the one that it was in."""
    count, quiet = state.count(), 0
    for n in range(rounds):
        sizes = state.groupBy("label").agg(F.sum("degree").alias("size"), F.count(F.lit(1)).alias("members"))
        ties = (
            edges.join(state.select(F.col("node").alias("dst"), "label"), "dst")
            .groupBy(F.col("src").alias("node"), "label")
            .agg(F.sum("weight").alias("tie"))
        )
        # Its own community is a choice without a tie, too.
        own = state.select("node", "label", F.lit(0).cast("long").alias("tie"))
        ties = ties.unionByName(own).groupBy("node", "label").agg(F.sum("tie").alias("tie")).join(sizes, "label")
        stays = F.col("label") == F.col("now")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("tie") - F.col("degree") * others / F.lit(float(total))
        chosen = (
            ties.join(state.select("node", "degree", F.col("label").alias("now")), "node")
            .groupBy("node")
            # Equal gains: stay, else the smallest label.
            .agg(
                F.max(F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("label")).alias("label"), "members")).alias("best"),
                F.max(stays & (F.col("members") == 1)).alias("alone"),
            )
            .select("node", (-F.col("best.label")).alias("best"), (F.col("alone") & (F.col("best.members") == 1)).alias("both_alone"))
        )
        may_move = (F.pmod(F.xxhash64("node", F.lit(n // 2)), F.lit(2)) == n % 2) & ~(F.col("both_alone") & (F.col("best") > F.col("label")))
        state = state.join(chosen, "node").select(
            "node", "degree", F.when(may_move, F.col("best")).otherwise(F.col("label")).alias("label"), (may_move & (F.col("best") != F.col("label"))).alias("moved")
        )
        state = stored(state, "community-moves")
        moved = state.where("moved").count()
        state = state.drop("moved")
        quiet = quiet + 1 if moved * STILL <= count else 0
        if quiet == 2:  # both halves
            break
    return state


def communities(ties: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, community) of every node with a tie; a community is named by its smallest node.

    ``ties`` has ``src``, ``dst`` and ``weight``, both ways.
    """
    edges = stored(ties.select("src", "dst", "weight"), "community-ties")
    total = edges.agg(F.sum("weight")).first()[0] or 0
    nodes = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    nodes = authors = stored(nodes, "community-nodes")
    author_edges = edges
    members = nodes.select("node", F.col("node").alias("label"))
    while True:
        moved = _settled(edges.where("src != dst"), nodes.withColumn("label", F.col("node")), total, rounds)
        members = stored(
            members.join(moved.select(F.col("node").alias("label"), F.col("label").alias("into")), "label").select("node", F.col("into").alias("label")),
            "community-members",
        )
        merged = moved.groupBy(F.col("label").alias("node")).agg(F.sum("degree").alias("degree"))
        if merged.count() == nodes.count():
            break
        names = moved.select("node", "label")
        edges = stored(
            edges.join(names.select(F.col("node").alias("src"), F.col("label").alias("a")), "src")
            .join(names.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst")
            .groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
            .agg(F.sum("weight").alias("weight")),
            "community-ties",
        )
        nodes = stored(merged, "community-nodes")
    members = _settled(author_edges, authors.join(members, "node"), total, rounds)
    first = members.groupBy("label").agg(F.min("node").alias("community"))
    return members.join(first, "label").select("node", "community")


def author_communities(posts: DataFrame) -> DataFrame:
    """(user_id, community, size, inside, ties) of every author who is tied to another.

    ``community`` is the smallest user id in it and ``size`` its authors; ``ties``
    counts the posts that link the author to others, ``inside`` those within the community.
    """
    ties = stored(author_ties(posts), "author-ties")
    found = communities(ties)
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    here = ties.join(found.select(F.col("node").alias("src"), F.col("community").alias("a")), "src").join(
        found.select(F.col("node").alias("dst"), F.col("community").alias("b")), "dst"
    )
    weights = here.groupBy("src", F.col("a").alias("community")).agg(
        F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias("inside"), F.sum("weight").alias("ties")
    )
    return weights.join(sizes, "community").select(F.col("src").alias("user_id"), "community", "size", "inside", "ties")

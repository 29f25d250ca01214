"""Graph analyses as iterative DataFrame jobs.

* PageRank over who-mentions-whom;
* connected components of hashtags linked by appearing in one post;
* reply-chain roots by pointer doubling.

Every iteration is a join plus an aggregate.  Lineage is cut with
``checkpoint()``, which writes to the session's shared checkpoint folder, so
a lost executor only recomputes from the last checkpoint and plans stay small.
PageRank's edges are partitioned once by source and checkpointed; each task adds
up what its edges send to a node before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import casefolded_tags
from postlens.session import stored


# Nodes per partition of the per-node state in iterative jobs.
NODES_PER_PARTITION = 200_000


def _partitions(rows: int) -> int:
    """Partitions for per-node state, as many as the nodes need."""
    return max(2, math.ceil(rows / NODES_PER_PARTITION))


# PageRank -------------------------------------------------------------------------


def mention_edges(posts: DataFrame) -> DataFrame:
    """Distinct (src, dst) author-to-mentioned-id edges, self-mentions ignored."""
    targets = F.array_distinct(
        F.filter(F.transform("userMentionEntities", lambda m: m["id"]), lambda x: x.isNotNull())
    )
    pairs = posts.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("src"), F.explode(targets).alias("dst")
    )
    return pairs.where(F.col("src") != F.col("dst")).distinct()


def mention_nodes(posts: DataFrame) -> DataFrame:
    """Every non-null author id and mentioned id."""
    authors = posts.select(F.col("user.id").alias("node"))
    mentioned = posts.select(F.explode(F.transform("userMentionEntities", lambda m: m["id"])).alias("node"))
    return authors.unionByName(mentioned).where(F.col("node").isNotNull()).distinct()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """PageRank with uniform teleport; dangling nodes spread their score uniformly.

    ``nodes`` has a ``node`` column, ``edges`` distinct ``src``/``dst``.
    Iterates ``x <- d * P'x + (1 - d) / n`` over the out-degree-normalised
    edges, without redistributing dangling mass; for uniform dangling
    redistribution the PageRank vector is exactly ``x / sum(x)`` at the fixed
    point, so no global sum is needed per step.  The plan of each step refers
    to the previous one once, so ``check_every`` steps run as one job before a
    checkpoint, where the L1 change is measured.  Stops when the change per
    step is below ``tol``.  Returns (node, score); scores sum to 1.
    """
    nodes = nodes.select("node").checkpoint()
    n = nodes.count()
    p = _partitions(n)
    nodes = nodes.repartition(p, "node").checkpoint()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    weighted = (
        edges.join(out_deg, "src")
        .select("src", "dst", (F.lit(damping) / F.col("out_degree")).alias("w"))
        .repartition(p, "src")
        .checkpoint()
    )
    teleport = F.lit((1.0 - damping) / n)
    x = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    done = 0
    while done < max_iter:
        step = x
        for _ in range(min(check_every, max_iter - done)):
            contrib = (
                weighted.join(step, weighted.src == step.node)
                .select("dst", (F.col("score") * F.col("w")).alias("c"))
                .groupBy("dst")
                .agg(F.sum("c").alias("c"))
            )
            step = nodes.join(contrib, nodes.node == contrib.dst, "left").select(
                "node", (teleport + F.coalesce("c", F.lit(0.0))).alias("score")
            )
            done += 1
        step = step.checkpoint()
        change = (
            step.alias("a").join(x.alias("b"), "node").agg(F.sum(F.abs(F.col("a.score") - F.col("b.score")))).first()[0]
        )
        x = step
        if change is None or change < tol * check_every:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iter} steps")
    total = x.agg(F.sum("score")).scalar()
    return x.select("node", (F.col("score") / total).alias("score"))


def mention_pagerank(posts: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 200) -> DataFrame:
    """(user_id, score, in_degree): PageRank of authors on the mention graph."""
    edges = mention_edges(posts).checkpoint()
    scores = pagerank(mention_nodes(posts), edges, damping, tol, max_iter)
    in_deg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return scores.join(in_deg, "node", "left").select(
        F.col("node").alias("user_id"), "score", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")
    )


# Connected components ----------------------------------------------------------------


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component: (node, label).

    ``nodes`` has ``node``; ``edges`` has ``src``/``dst`` (either direction),
    best a sparse set such as a star per group.  Nodes without an edge keep
    their own label; an edge's ends need not be listed in ``nodes``.

    Each round merges every node into the neighbour that comes first in a fixed
    pseudo-random order and keeps only the edges between merged nodes, so the
    graph shrinks by a constant factor and the loop ends when no edge is left.
    A hub's edges are combined in each task before they are shuffled; the joins
    that rename edge ends have one row per node on one side, so adaptive
    execution can split a hub's rows.
    """
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    merges: list[DataFrame] = []
    while True:
        links = stored(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
        if links.isEmpty():
            break
        # A new order every eighth round, in case two neighbours ever hash alike.
        seed = F.lit(len(merges) // 8)
        ends = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = ends.groupBy(F.col("src").alias("node")).agg(F.min_by("dst", F.xxhash64("dst", seed)).alias("first"))
        into = F.when(F.xxhash64("first", seed) < F.xxhash64("node", seed), F.col("first")).otherwise(F.col("node"))
        merge = stored(first.select("node", into.alias("label")), "merges")
        merges.append(merge)
        links = (
            links.join(merge.select(F.col("node").alias("src"), F.col("label").alias("a")), "src")
            .join(merge.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
    if not merges:
        return nodes.select("node", F.col("node").alias("label"))
    roots = merges.pop()
    while merges:
        final = roots.select(F.col("node").alias("label"), F.col("label").alias("root"))
        roots = stored(
            merges.pop().join(final, "label", "left").select("node", F.coalesce("root", "label").alias("label")), "roots"
        )
    smallest = roots.groupBy("label").agg(F.min("node").alias("smallest"))
    named = roots.join(smallest, "label").select("node", "smallest")
    return nodes.select("node").join(named, "node", "left").select("node", F.coalesce("smallest", "node").alias("label"))


def hashtag_components(posts: DataFrame) -> DataFrame:
    """(tag, component, size): components of case-folded tags linked by sharing a post.

    Each post links its tags to its smallest tag (a star), which keeps the
    connectivity of all pairs with one edge per tag.
    """
    tags = posts.select(F.array_distinct(casefolded_tags()).alias("t")).where(F.size("t") > 0)
    nodes = tags.select(F.explode("t").alias("node")).distinct()
    star = tags.where(F.size("t") > 1).select(
        F.array_min("t").alias("src"), F.explode("t").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    labels = connected_components(nodes, star)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("tag"), F.col("label").alias("component"), "size"
    )


# Reply chains --------------------------------------------------------------------------


def reply_parents(posts: DataFrame) -> DataFrame:
    """(node, parent) for every distinct post id; parent null when it has none.

    The parent is the replied-to id when it is not -1 and is itself a captured
    post; if deliveries disagree, the smallest such id.
    """
    ids = posts.select(F.col("id").alias("node")).where(F.col("node").isNotNull()).distinct()
    links = (
        posts.where(F.col("inReplyToStatusId") != -1)
        .select(F.col("id").alias("node"), F.col("inReplyToStatusId").alias("parent"))
        .distinct()
    )
    present = links.join(ids.select(F.col("node").alias("parent")), "parent", "left_semi")
    parent = present.groupBy("node").agg(F.min("parent").alias("parent"))
    return ids.join(parent, "node", "left")


def reply_chain_roots(posts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(post_id, root_id, depth): the first post reached by following reply links.

    Pointer doubling: each round every unresolved post jumps to its pointer's
    pointer, so a chain of length d resolves in about log2(d) rounds.  When a
    round resolves nothing new, the rest lie on or lead into cycles and get a
    null root and depth.
    """
    parents = reply_parents(posts).checkpoint()
    p = _partitions(parents.count())
    state = parents.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("steps"),
        F.col("parent").isNull().alias("done"),
    ).repartition(p, "node").checkpoint()
    pending = state.where(~F.col("done")).count()
    rounds = max_rounds or (int(math.log2(max(state.count(), 2))) + 3)
    for _ in range(rounds):
        if pending == 0:
            break
        hop = state.select(
            F.col("node").alias("via"),
            F.col("ptr").alias("via_ptr"),
            F.col("steps").alias("via_steps"),
            F.col("done").alias("via_done"),
        )
        active = state.where(~F.col("done")).join(hop, F.col("ptr") == F.col("via"), "left")
        moved = active.select(
            "node",
            F.col("via_ptr").alias("ptr"),
            (F.col("steps") + F.col("via_steps")).alias("steps"),
            F.col("via_done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(moved).repartition(p, "node").checkpoint()
        now_pending = state.where(~F.col("done")).count()
        if now_pending == pending:
            break
        pending = now_pending
    return state.select(
        F.col("node").alias("post_id"),
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
    )


def reply_thread_sizes(posts: DataFrame) -> DataFrame:
    """Per conversation root with replies: replies, distinct repliers and deepest level.

    Built on ``reply_chain_roots``; posts on reply cycles belong to no thread.
    """
    roots = reply_chain_roots(posts).where(F.col("depth") > 0)
    authors = posts.select(F.col("id").alias("post_id"), F.col("user.id").alias("user_id"))
    joined = roots.join(authors, "post_id", "left")
    return joined.groupBy("root_id").agg(
        F.countDistinct("post_id").alias("replies"),
        F.countDistinct("user_id").alias("repliers"),
        F.max("depth").alias("max_depth"),
    )


def mention_reciprocity(posts: DataFrame) -> DataFrame:
    """Author pairs who mention each other: (user_a < user_b) with posts each way.

    Each direction counts the posts (repeats included) in which one author
    mentions the other; a pair appears only when both directions occur.
    """
    targets = F.array_distinct(
        F.filter(F.transform("userMentionEntities", lambda m: m["id"]), lambda x: x.isNotNull())
    )
    pairs = posts.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("src"), F.explode(targets).alias("dst")
    ).where(F.col("src") != F.col("dst"))
    counts = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    forward = counts.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.col("n").alias("a_to_b")
    )
    backward = counts.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.col("n").alias("b_to_a")
    )
    return forward.join(backward, ["user_a", "user_b"])

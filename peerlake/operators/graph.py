"""Graph analyses of who reviews whom, as iterative DataFrame jobs.

Both algorithms keep one row per node (and per edge) and run each round as a join
plus a grouped aggregate, shuffling on node id; state is written out (lineage
cut) every few rounds so long runs stay cheap to plan and survive lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.links import review_submissions
from peerlake.session import Workspace
from peerlake.sources.tables import SourceTables


def review_edges(tables: SourceTables) -> DataFrame:
    """Directed reviewer -> author edges (one row per review), self-reviews excluded."""
    return (review_submissions(tables)
            .where(F.col("author_id").isNotNull() & (F.col("author_id") != F.col("student_id")))
            .select(F.col("student_id").alias("src"), F.col("author_id").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternating stars: first every node links its larger neighbours to its smallest
    one, then its smaller neighbours and itself. Both keep the components, and the
    edges end up as one star around each smallest node after a number of rounds that
    grows with the logarithm of the graph, however long its chains are. Returns
    (node, component) for ``edges`` (src, dst).
    """
    work = Workspace(edges.sparkSession, "components")
    pairs = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    alone = pairs.where("node = near").select("node", F.col("near").alias("component"))
    stars, step = work.store(pairs.where("node <> near").distinct(), "edges"), 0
    while True:
        # With one edge per node and no node that is also a centre, all edges form stars.
        repeated = stars.groupBy("node").count().where("count > 1")
        chained = stars.join(stars.select(F.col("near").alias("node")), "node", "left_semi")
        if repeated.isEmpty() and chained.isEmpty():
            break
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        large = work.store(large, f"large-{step}")
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = (large.join(least, "node").where("near <> least")
                 .select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .unionByName(least.select("node", F.col("least").alias("near"))).distinct())
        stars = work.store(small, f"small-{step}")
        work.drop(f"large-{step}", f"small-{step - 1}" if step else "edges")
        step += 1
    labels = stars.select("node", F.col("near").alias("component"))
    centres = labels.select(F.col("component").alias("node"), "component")
    return labels.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def review_network_components(tables: SourceTables) -> DataFrame:
    """Per student on any review edge: component id (smallest member) and size."""
    comps = connected_components(review_edges(tables))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("StudentID"), F.col("component").alias("component_id"), "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank on directed edges (repeated edges add weight).

    s(v) = (1-d)/N + d * (sum over u->v of s(u) w(u,v)/W(u) + mass of nodes without
    out-edges / N). Iterates until the L1 change of a round is below ``tol``, which
    shrinks by the damping factor each time; scores sum to 1. Each round is one join + aggregate over the edges, written out;
    the round's change and the mass of nodes without out-edges come back together
    as two numbers. The joins shuffle at every size: broadcasts would send the scores of all nodes through the driver
    in every round. Returns (node, score).
    """
    work = Workspace(edges.sparkSession, "pagerank")
    weighted = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    out = weighted.groupBy("src").agg(F.sum("w").alias("_W"))
    links = work.store(weighted.join(out.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")),
                       "links")
    nodes = (links.select(F.col("src").alias("node"))
             .unionByName(links.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")).hint("merge"), "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    nodes = work.store(nodes, "nodes")
    n, dangling_count = nodes.agg(F.count(F.lit(1)), F.sum(F.col("dangling").cast("long"))).first()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n))
    spill = (dangling_count or 0) / n
    base = (1.0 - damping) / n
    for step in count():
        contrib = (links.join(scores.select(F.col("node").alias("src"), "score").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        new = (scores.select("node", "dangling").join(contrib.hint("merge"), "node", "left")
               .select("node", "dangling",
                       (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0))
                                                        + F.lit(spill / n))).alias("score")))
        new = work.store(new, f"scores-{step}")
        delta, spill = (new.join(scores.select("node", F.col("score").alias("_prev")).hint("merge"), "node")
                        .agg(F.sum(F.abs(F.col("score") - F.col("_prev"))),
                             F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)))
                        .first())
        if step:
            work.drop(f"scores-{step - 1}")
        scores = new
        if delta < tol:
            break
    return scores.select("node", "score")


def reviewer_rank(tables: SourceTables) -> DataFrame:
    """PageRank of students on the reviewer -> author graph."""
    return pagerank(review_edges(tables)).select(F.col("node").alias("StudentID"), "score")

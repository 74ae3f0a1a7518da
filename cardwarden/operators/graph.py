"""Iterative graph algorithms as joins and aggregations over edge lists.

No step collects a node's neighbours: high-degree nodes are handled by partial aggregation and
salted joins. Iterations are materialized in scratch storage, which truncates lineage and survives
executor loss. Each checkpoint is released once the next one has been written.
"""

from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.hot_keys import create_sample
from cardwarden.operators.joins import skew_join
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize, materialize_measured, release

STEPS_PER_STORE = 5


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each two-column undirected edge into two directed edges (`node`, `other`)."""
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, other)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with the smallest node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain takes logarithmically many iterations.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    canonical_edges = pairs.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()
    edges = materialize(canonical_edges, "components")
    while not _is_star_forest(edges):
        sample = create_sample(edges, edges.columns)
        min_by_low = _find_min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = skew_join(
            edges, min_by_low, ["low"], "left", "high", sample
        ).selectExpr("high", "low AS via", "coalesce(lowest, low) AS low")
        min_by_high = _find_min_neighbours(large_star)
        small_star = skew_join(
            large_star, min_by_high, ["high"], "inner", "via", sample
        ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        previous_edges = edges
        edges = materialize(small_star.distinct(), "components")
        release(previous_edges)
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.select("high", "low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS between_two")
    )
    return nodes.filter("between_two").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable `node`, its `hops` to the nearest seed, and that seed's `origin`.

    `seeds` holds (`node`, `origin`), and ties go to the smallest `origin`. Distances are relaxed
    until convergence, so they are exact. Each iteration also adds shortcut edges twice as long as
    the previous ones, at most one per node, so a long chain takes logarithmically many iterations.
    """
    spark = edges.sparkSession
    shortcuts, edge_count = materialize_measured(
        to_directed_edges(edges).distinct(), "arcs", F.count("*")
    )
    weighted_edges = shortcuts.withColumn("length", F.lit(1))
    length = 1
    shortcut_count = edge_count
    labels = seeds.selectExpr("node", "struct(0 AS hops, origin) AS label")
    improved = True
    while improved:
        previous_labels = labels
        relax = partial(
            materialize_measured,
            _relax_distances(labels, weighted_edges),
            "hops",
            F.count_if("fresh"),
        )
        if shortcut_count and 2 * length <= edge_count:
            double = partial(
                materialize_measured,
                _double_shortcuts(shortcuts),
                "jumps",
                F.count("*"),
            )
            (labels, improved), (shortcuts, shortcut_count) = run_concurrently(
                spark, [relax, double]
            )
            length *= 2
            weighted_edges = weighted_edges.union(
                shortcuts.withColumn("length", F.lit(length))
            )
        else:
            labels, improved = relax()
        release(previous_labels)
    return labels.select("node", "label.*")


def _relax_distances(labels: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Relax every edge once and return each node's best label, flagged `fresh` if it improved."""
    candidates = skew_join(
        weighted_edges, labels, ["node"], "inner", "other"
    ).selectExpr("other", "struct(label.hops + length AS hops, label.origin)", "true")
    return (
        labels.selectExpr("node", "label", "false AS fresh")
        .union(candidates)
        .groupBy("node")
        .agg(F.min(F.struct("label", "fresh")).alias("best"))
        .select("node", "best.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Build shortcuts of twice the length by linking each node's smallest and largest neighbour."""
    endpoints = shortcuts.groupBy("node").agg(
        F.min("other").alias("a"), F.max("other").alias("b")
    )
    return to_directed_edges(endpoints.filter("a != b").select("a", "b")).distinct()


def bipartite_k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the distinct edges of the k-core, where every node has at least `min_degree` edges.

    Each column is one side of the graph. Low-degree nodes are pruned from each side in turn.
    """
    edges, edge_count = materialize_measured(edges.distinct(), "core", F.count("*"))
    previous_count = None
    sample = create_sample(edges, edges.columns)
    while edge_count and edge_count != previous_count:
        previous_count, previous_edges = edge_count, edges
        for side, other_side in permutations(edges.columns):
            core_nodes = (
                edges.groupBy(side).count().filter(F.col("count") >= min_degree)
            )
            edges = skew_join(
                edges, core_nodes, [side], "left_semi", other_side, sample
            )
        edges, edge_count = materialize_measured(edges, "core", F.count("*"))
        release(previous_edges)
    return edges


def personalized_page_rank(
    edges: DataFrame, seeds: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Compute each `node`'s `score` over the distinct undirected `edges` after `iterations` steps.

    The `seeds` that have an edge share a total score of 1, and a `restart_prob` fraction of the
    total score returns to them at each step. Without such seeds every score is 0.
    """
    directed_edges = to_directed_edges(materialize(edges.distinct(), "edges"))
    seed_flags = seeds.toDF("node").distinct().withColumn("seed", F.lit(1))
    degrees = directed_edges.groupBy("node").count().join(seed_flags, "node", "left")
    # Shuffle and sort numeric IDs instead of names. Materializing the IDs keeps them stable.
    indexed_nodes = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes, seed_count = materialize_measured(indexed_nodes, "nodes", F.count("seed"))
    transitions = materialize(
        _build_transition_weights(directed_edges, nodes, 1 - restart_prob), "flows"
    )
    sample = create_sample(transitions, ["id", "target"])
    scores = nodes.filter("seed = 1").select(
        "id", F.lit(1 / max(seed_count, 1)).alias("score")
    )
    restart_scores = scores.withColumn("score", restart_prob * F.col("score"))
    checkpoint = scores
    for step in range(1, iterations + 1):
        scored_edges = skew_join(transitions, scores, ["id"], "inner", "target", sample)
        contributions = scored_edges.selectExpr("target", "score * share")
        scores = (
            restart_scores.union(contributions)
            .groupBy("id")
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_STORE == 0:
            scores = materialize(scores, "scores")
            release(checkpoint)
            checkpoint = scores
    return (
        nodes.join(scores, "id", "left").select("node", "score").fillna({"score": 0.0})
    )


def _build_transition_weights(
    directed_edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return each edge from `id` to `target` with the `share` of the source's score it carries."""
    sample = create_sample(directed_edges, directed_edges.columns)
    targets = nodes.selectExpr("node AS other", "id AS target")
    out_edges = skew_join(directed_edges, nodes, ["node"], "inner", "other", sample)
    return skew_join(out_edges, targets, ["other"], "inner", "id", sample).select(
        "id", "target", (damping / F.col("count")).alias("share")
    )

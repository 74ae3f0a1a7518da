"""Community detection on the bipartite graph of cards and the terminals they use.

The algorithm maximizes bipartite modularity (Barber, "Modularity and community detection in
bipartite networks", 2007): the edge weight within communities in excess of the expected weight.
Comparing against this null model prevents a fleet card or a web terminal from collapsing the graph
into one community.

Each terminal starts in its own community. Every iteration assigns cards to their best community,
does the same for terminals, and merges strongly connected communities, until modularity converges.
With one side's assignments fixed, those of the other side are independent of each other, so each
step is one join and aggregation.

Iterations run on integer node ids, with edges packed into adjacency lists of bounded length. Only
the votes emitted from those lists are shuffled row by row.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.graphs.traffic import NODE_KINDS, get_card_terminal_edges
from cardwarden.operators.hot_keys import Sample, create_sample
from cardwarden.operators.joins import join_null_safe, skew_join
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.rules.links import with_card
from cardwarden.storage.scratch import materialize, materialize_measured, release

MIN_GAIN = 0.005

# Two communities merge only if the edge weight between them exceeds this multiple of the expected.
MERGE_LIFT = 1.5

# A node with a higher total edge weight is a hub, and is split across adjacency lists and tasks.
# The minimum edge weight is 70, so any other node has at most 1,000 edges.
HUB_STRENGTH = 70_000


def find_communities(transactions: DataFrame) -> DataFrame:
    """Return one row per card and terminal with its `community_id` and the community's node count.

    `outside_share` is the fraction of the node's `transactions` that cross into another community.
    A community's id is that of the terminal it originated from.
    """
    endpoints = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(kind).alias("node_id"),
                F.col(f"{kind}_community").alias("community_id"),
            )
            for kind in NODE_KINDS
        )
    )
    outside_share = F.expr(
        "sum(IF(card_community = terminal_community, 0, uses)) / sum(uses)"
    )
    nodes = (
        label_edges(transactions)
        .select("*", F.inline(endpoints))
        .groupBy("kind", "node_id", "community_id")
        .agg(F.sum("uses").alias("transactions"), outside_share.alias("outside_share"))
    )
    nodes = materialize(nodes, "members")
    sizes = nodes.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return join_null_safe(nodes, sizes, ["community_id"], "inner").select(
        "kind",
        "node_id",
        "community_id",
        "community_size",
        "transactions",
        "outside_share",
    )


def find_cross_community_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions whose card and terminal belong to different communities.

    `pair_uses` counts the card's transactions at that terminal; a single use is the most anomalous.
    """
    cross_edges = label_edges(transactions).filter(
        "card_community != terminal_community"
    )
    cross_edges, edge_count = materialize_measured(
        cross_edges.drop("weight"), "crossing", F.count("*")
    )
    candidates = build_prefilter(cross_edges, NODE_KINDS, edge_count).thin(
        with_card(transactions), NODE_KINDS
    )
    return skew_join(
        candidates, cross_edges, NODE_KINDS, "inner", "trans_id"
    ).selectExpr(
        "trans_id",
        *NODE_KINDS,
        "card_community",
        "terminal_community",
        "uses AS pair_uses",
    )


def label_edges(transactions: DataFrame) -> DataFrame:
    """Return each (`card`, `terminal`) edge with its `uses` and both endpoints' communities."""
    edges, sample, assignments = _assign_communities(transactions)
    for kind, nodes in assignments.items():
        edges = _join_node_attributes(
            edges, nodes.toDF(kind, f"{kind}_community"), sample
        )
    return edges


def _assign_communities(
    transactions: DataFrame,
) -> tuple[DataFrame, Sample, dict[str, DataFrame]]:
    """Return the edges, an edge sample, and the community assignments for each node kind."""
    pairs = (
        get_card_terminal_edges(transactions)
        .groupBy(*NODE_KINDS)
        .agg(F.count("*").alias("uses"))
    )
    # Log scaling dampens repeated use. Integer weights keep the sums deterministic.
    weighted_edges = pairs.withColumn(
        "weight", F.ceil(100 * F.log1p("uses")).cast("int")
    )
    edges, total_weight = materialize_measured(weighted_edges, "uses", F.sum("weight"))
    sample = create_sample(edges, NODE_KINDS)
    nodes = {kind: _index_nodes(edges, kind) for kind in NODE_KINDS}
    adjacency_lists = _build_adjacency_lists(edges, nodes, sample)
    best_labels = _optimize_modularity(
        adjacency_lists, nodes["terminal"], float(total_weight or 1)
    )
    release(*adjacency_lists.values())

    community_names = nodes["terminal"].selectExpr(
        "node AS community", "terminal AS name"
    )
    assignments = {}
    for kind, labels in zip(NODE_KINDS, best_labels):
        named_labels = join_null_safe(labels, community_names, ["community"], "inner")
        assignments[kind] = materialize(
            nodes[kind].join(named_labels, "node").select(kind, "name"), "placed"
        )
    return edges, sample, assignments


def _index_nodes(edges: DataFrame, kind: str) -> DataFrame:
    """Return each card or terminal with its `strength` and an order-preserving `node` id."""
    strengths = materialize(
        edges.groupBy(kind).agg(F.sum("weight").alias("strength")), "strengths"
    )
    indexed = strengths.orderBy(kind).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return materialize(indexed, "nodes")


def _adjacency_list_count(strength_col: str) -> Column:
    return F.ceil(F.col(strength_col) / HUB_STRENGTH)


def _build_adjacency_lists(
    edges: DataFrame, nodes: dict[str, DataFrame], sample: Sample
) -> dict[str, DataFrame]:
    """Build the adjacency lists of each node kind, keyed by `node` and `part`.

    Each list is three parallel arrays: `neighbours`, `weights` and `hub_strengths`. The last holds
    the neighbour's strength if it is a hub, and 0 otherwise.
    """
    for kind, endpoints in nodes.items():
        edges = _join_node_attributes(
            edges, endpoints.toDF(kind, f"{kind}_strength", f"{kind}_node"), sample
        )
    edges = materialize(edges.drop(*NODE_KINDS, "uses"), "numbered-uses")
    adjacency_lists = {}
    for kind, other_kind in permutations(NODE_KINDS):
        salt = F.pmod(
            F.xxhash64(f"{other_kind}_node"), _adjacency_list_count(f"{kind}_strength")
        )
        hub_strength = (
            f"IF({other_kind}_strength > {HUB_STRENGTH}, {other_kind}_strength, 0)"
        )
        entry = F.expr(
            f"struct({other_kind}_node AS node, weight, {hub_strength} AS hub_strength)"
        )
        adjacency = (
            edges.groupBy(F.col(f"{kind}_node").alias("node"), salt.alias("part"))
            .agg(F.collect_list(entry).alias("entries"))
            .selectExpr(
                "node",
                "part",
                "entries.node AS neighbours",
                "entries.weight AS weights",
                "entries.hub_strength AS hub_strengths",
            )
        )
        adjacency_lists[kind] = materialize(adjacency, "neighbours")
    release(edges)
    return adjacency_lists


def _optimize_modularity(
    adjacency_lists: dict[str, DataFrame], terminals: DataFrame, total_weight: float
) -> tuple[DataFrame, ...]:
    """Return the card and terminal labels from the iteration with the highest modularity."""
    terminals = terminals.selectExpr("node", "strength", "node AS community")
    best_labels = ()
    best_modularity = -1.0
    to_release = ()
    while True:
        cards = _select_best_community(
            _emit_votes(adjacency_lists["terminal"], terminals), total_weight
        )
        vote_totals = materialize(
            _sum_votes(_emit_votes(adjacency_lists["card"], cards)), "votes"
        )
        terminals = _select_best_community(vote_totals, total_weight)
        # The vote totals already hold each terminal's edge weight to every card community.
        terminal_labels = terminals.selectExpr(
            "node", "community AS terminal_community"
        )
        traffic = skew_join(
            vote_totals, terminal_labels, ["node"], "inner", "community"
        )
        community_edges, modularity = materialize_measured(
            _compute_community_edge_weights(
                traffic.withColumnRenamed("community", "card_community"), total_weight
            ),
            "ties",
            F.expr("sum(IF(a = b, shared - expected, 0))") / (2 * total_weight),
        )
        release(vote_totals, *to_release)
        gain = (modularity or 0.0) - best_modularity
        if gain > 0:
            release(*best_labels)
            best_labels = (cards, terminals)
            best_modularity = modularity or 0.0
        if gain < MIN_GAIN:
            return best_labels
        terminals = materialize(_merge(terminals, community_edges), "merged")
        to_release = (community_edges, terminals)


def _join_node_attributes(
    edges: DataFrame, nodes: DataFrame, sample: Sample
) -> DataFrame:
    """Join node attributes to edges on the first column of `nodes` (`card` or `terminal`)."""
    kind = nodes.columns[0]
    (other_kind,) = set(NODE_KINDS) - {kind}
    return skew_join(edges, nodes, [kind], "inner", other_kind, sample)


def _emit_votes(adjacency: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Emit one vote per edge, with the target `node` and the source's `community` and `volume`."""
    volumes = source_nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    salts = F.explode(F.sequence(F.lit(0), _adjacency_list_count("strength") - 1))
    return (
        join_null_safe(source_nodes, volumes, ["community"], "inner")
        .withColumn("part", salts)
        .join(adjacency.hint("merge"), ["node", "part"])
        .selectExpr(
            "community",
            "volume",
            "inline(arrays_zip(hub_strengths, weights, neighbours))",
        )
        .toDF("community", "volume", "hub_strength", "weight", "node")
    )


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy(votes.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def _select_best_community(votes: DataFrame, total_weight: float) -> DataFrame:
    """Assign each `node` to the `community` where its edge weight most exceeds the expected weight.

    One shuffle partitions the votes by node. Hubs are also split by community to avoid skew.
    """
    partition_cols = ["node", "spread"]
    salted_votes = votes.selectExpr("IF(hub_strength > 0, community, 0) AS spread", "*")
    partition_weight = F.sum("weight").over(Window.partitionBy(*partition_cols))
    excess_weight = F.col("weight") - F.col("strength") * (
        F.col("volume") / total_weight
    )
    labels = (
        _sum_votes(salted_votes.repartition(*partition_cols))
        .withColumn("strength", F.greatest("hub_strength", partition_weight))
        .groupBy("node")
        .agg(F.max(F.struct(excess_weight, "community", "strength")).alias("best"))
        .select("node", "best.strength", "best.community")
    )
    return materialize(labels, "communities")


def _compute_community_edge_weights(
    labelled_edges: DataFrame, total_weight: float
) -> DataFrame:
    """Compute `shared` and `expected` weight between communities `a` and `b` in both directions."""
    flows = (
        labelled_edges.selectExpr(
            """stack(2, card_community, terminal_community, weight, 0L,
                        terminal_community, card_community, 0L, weight) AS (a, b, spent, taken)"""
        )
        .groupBy("a", "b")
        .agg(F.sum("spent").alias("spent"), F.sum("taken").alias("taken"))
    )
    community_edges = flows
    for endpoint in "ab":
        volumes = flows.groupBy(F.col("a").alias(endpoint)).agg(
            F.expr(
                f"struct(double(sum(spent)) AS spent, double(sum(taken)) AS taken) AS of_{endpoint}"
            )
        )
        community_edges = join_null_safe(community_edges, volumes, [endpoint], "inner")
    expected = (
        F.expr("of_a.spent * of_b.taken + of_a.taken * of_b.spent") / total_weight
    )
    return community_edges.select(
        "a",
        "b",
        F.expr("spent + taken AS shared"),
        expected.alias("expected"),
        F.expr(
            "(of_a.spent + of_a.taken, a) < (of_b.spent + of_b.taken, b) AS smaller"
        ),
    )


def _merge(terminals: DataFrame, community_edges: DataFrame) -> DataFrame:
    """Reassign each community's terminals to its best merge target, if that target is larger."""
    merge_targets = (
        community_edges.filter(f"a != b AND shared > {MERGE_LIFT} * expected")
        .groupBy(F.col("a").alias("community"))
        .agg(F.expr("max(struct(shared - expected, b, smaller)) AS partner"))
        .filter("partner.smaller")
    )
    return join_null_safe(terminals, merge_targets, ["community"], "left").selectExpr(
        "node", "strength", "coalesce(partner.b, community) AS community"
    )

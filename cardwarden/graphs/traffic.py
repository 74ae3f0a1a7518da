"""The bipartite graph of cards and terminals, including those missing from the dimension tables.

Results have one row per node, keyed by `kind` (card or terminal) and `node_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.amounts import rejected
from cardwarden.functions.text import normalize_card_num
from cardwarden.operators.graph import bipartite_k_core, personalized_page_rank
from cardwarden.rules.links import build_card_holders, flag_blacklisted_clients
from cardwarden.sources.inputs import BankTables

NODE_KINDS = ("card", "terminal")


def get_card_terminal_edges(transactions: DataFrame) -> DataFrame:
    """Return the `card` and `terminal` of every transaction where both are non-null."""
    return transactions.select(normalize_card_num(), "terminal").dropna()


def propagate_risk(
    bank: BankTables, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score nodes with personalized PageRank, seeded from blacklisted clients' cards."""

    def prefixed_node_id(kind: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), kind).alias(kind)

    holders = build_card_holders(
        bank.cards, bank.accounts, flag_blacklisted_clients(bank)
    )
    seeds = holders.filter("blacklisted").select(prefixed_node_id("card"))
    edges = get_card_terminal_edges(bank.transactions).select(
        *map(prefixed_node_id, NODE_KINDS)
    )
    return personalized_page_rank(edges, seeds, iterations, restart_prob).selectExpr(
        "substring_index(node, ':', 1) AS kind",
        "substr(node, instr(node, ':') + 1) AS node_id",
        "score",
    )


def find_rejection_k_core(transactions: DataFrame, min_degree: int = 4) -> DataFrame:
    """Return the nodes in the k-core of the rejected-transaction graph, with k = `min_degree`."""
    core = bipartite_k_core(
        get_card_terminal_edges(transactions.filter(rejected())), min_degree
    )
    members = core.unpivot([], list(NODE_KINDS), "kind", "node_id")
    return members.groupBy("kind", "node_id").agg(F.count("*").alias("core_degree"))

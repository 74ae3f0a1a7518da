"""Graph algorithms on shapes that are hard for them: long chains, hubs and cycles."""

import random
from collections import Counter
from functools import partial
from itertools import combinations, product

import pytest

from cardwarden import schemas
from cardwarden.graphs import jobs
from cardwarden.graphs.communities import (
    find_communities,
    find_cross_community_transactions,
)
from cardwarden.graphs.identities import find_near_duplicates
from cardwarden.operators import graph
from cardwarden.operators.similarity import find_one_edit_pairs
from tests.support.builders import make_client, day, make_df, make_transaction
from tests.support.compare import collect_multiset, run_sql, to_tuples

VERTEX_IDS = [str(number) for number in random.Random(5).sample(range(10_000), 800)]
CHAIN = VERTEX_IDS[:500]
HUB = VERTEX_IDS[500:700]
CYCLE = VERTEX_IDS[700:721]
TANGLE = VERTEX_IDS[721:]
EDGES = [
    *zip(CHAIN, CHAIN[1:]),
    *((HUB[0], spoke) for spoke in HUB[1:]),
    *zip(CYCLE, CYCLE[1:] + CYCLE[:1]),
    *random.Random(5).sample(list(combinations(TANGLE, 2)), 90),
]


def compute_hop_distances(origin):
    hops, frontier = {}, {origin}
    while frontier:
        hops.update(dict.fromkeys(frontier, max(hops.values(), default=-1) + 1))
        touching = [edge for edge in EDGES if frontier.intersection(edge)]
        frontier = {end for edge in touching for end in edge} - set(hops)
    return hops


@pytest.fixture
def writes(monkeypatch):
    """How often each kind of intermediate result is stored, which counts the iterations."""
    counts = Counter()

    def counting(store, rows, label, *measure):
        counts[label] += 1
        return store(rows, label, *measure)

    for store in (graph.materialize, graph.materialize_measured):
        monkeypatch.setattr(graph, store.__name__, partial(counting, store))
    return counts


def test_components_of_a_long_chain_take_few_iterations(spark, writes):
    expected = {}
    for node in {end for edge in EDGES for end in edge}:
        if node not in expected:
            reached = compute_hop_distances(node)
            expected.update(dict.fromkeys(reached, min(reached)))
    edges = make_df(spark, "a string, b string", [*EDGES, EDGES[0], ("loop", "loop")])
    assert collect_multiset(graph.connected_components(edges)) == Counter(
        expected.items()
    )
    assert 1 < writes["components"] <= 15


def test_distances_along_a_long_chain_take_few_iterations(spark, writes):
    origins = [CHAIN[0], CHAIN[10], HUB[5], CYCLE[0], *TANGLE[:3]]
    expected = {}
    for origin in origins:
        for node, hops in compute_hop_distances(origin).items():
            expected[node] = min(expected.get(node, (hops, origin)), (hops, origin))
    seeds = make_df(spark, "node string, origin string", [(it, it) for it in origins])
    found = graph.find_nearest_seeds(make_df(spark, "a string, b string", EDGES), seeds)
    assert collect_multiset(found) == Counter(
        (node, *label) for node, label in expected.items()
    )
    assert 1 < writes["hops"] <= 15


def test_peeling_a_core_follows_knock_on_losses(spark):
    block = list(product("ab", "xy"))
    tail = [("c", "x"), ("c", "z"), ("d", "z"), ("d", "w"), ("e", "w")]
    edges = make_df(spark, "left string, right string", block + tail + tail)
    assert collect_multiset(graph.bipartite_k_core(edges, 2)) == Counter(block)
    assert graph.bipartite_k_core(edges, 3).isEmpty()


def test_page_rank_without_seeds_is_zero(spark):
    edges = make_df(spark, "a string, b string", [("a", "b")])
    scores = graph.personalized_page_rank(
        edges, make_df(spark, "node string", [("c",)]), 2, 0.15
    )
    assert collect_multiset(scores) == Counter([("a", 0.0), ("b", 0.0)])


def test_every_pair_one_edit_apart_is_found_once(spark):
    def shortened(text):
        return [text[:n] + text[n + 1 :] for n in range(len(text))]

    def one_edit(a, b):
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return replaced or a in shortened(b) or b in shortened(a)

    texts = sorted(
        "".join(it) for size in range(5) for it in product("aё😀", repeat=size)
    )
    rows = [(1, text) for text in texts] + [(2, "a")]
    found = find_one_edit_pairs(
        make_df(spark, "block int, name string", rows), "block", "name"
    )
    assert collect_multiset(found) == Counter(
        (1, *pair) for pair in combinations(texts, 2) if one_edit(*pair)
    )


def test_a_crowd_of_namesakes_gives_each_of_its_pairs_once(spark):
    names = ["Lee"] * 250 + ["LEA"] * 120 + ["Other"]
    rows = [
        make_client(n, last_name=name, date_of_birth=day(1))
        for n, name in enumerate(names)
    ]
    found = find_near_duplicates(make_df(spark, schemas.CLIENTS, rows))
    assert collect_multiset(found, "client_a", "client_b", "distance") == Counter(
        (*sorted([f"C{a}", f"C{b}"]), int(names[a] != names[b]))
        for a, b in combinations(range(370), 2)
    )


def test_communities_recover_towns_despite_a_fleet_card_and_a_web_terminal(spark):
    rng = random.Random(2)
    towns = "pqrs"
    cards = [f"{town}-card{n}" for town in towns for n in range(30)]
    uses = [
        (card, f"{card[0]}-till{rng.randrange(6)}") for card in cards for _ in range(12)
    ]
    uses += [(card, "web") for card in cards]
    uses += [("fleet", f"{town}-till{n}") for town in towns for n in range(6)] * 10
    rows = [
        make_transaction(n, 0, card, terminal=till)
        for n, (card, till) in enumerate(uses)
    ]
    rows += [
        make_transaction("trip", 0, " p-card0", terminal="q-till0"),
        make_transaction("blank", 0, None),
    ]
    transactions = make_df(spark, schemas.TRANSACTIONS, rows)

    nodes = find_communities(transactions).collect()
    placed = {(row.node_id[0], row.community_id) for row in nodes if "-" in row.node_id}
    assert len(nodes) == len(cards) + 4 * 6 + 2
    assert len(placed) == len({community for _, community in placed}) == len(towns)
    assert {it.community_id: it.community_size for it in nodes} == Counter(
        it.community_id for it in nodes
    )

    outside = find_cross_community_transactions(transactions).filter(
        "card != 'fleet' AND terminal != 'web'"
    )
    assert collect_multiset(outside, "trans_id", "pair_uses") == {("trip", 1): 1}


def test_outside_use_is_counted_exactly_for_the_communities_found(spark, rough_dir):
    listing = "SELECT trans_id, trim(card_num, ' '), terminal FROM fact_transactions"
    uses = [use for use in to_tuples(run_sql(rough_dir, listing)) if None not in use]
    nodes = {
        row[:2]: row
        for row in jobs.card_terminal_communities(spark, rough_dir).collect()
    }

    def ends(use):
        return [("card", use[1]), ("terminal", use[2])]

    crossing = [
        use for use in uses if len({nodes[end].community_id for end in ends(use)}) == 2
    ]
    total, outside = (
        Counter(end for use in it for end in ends(use)) for it in (uses, crossing)
    )
    assert {
        key: (row.transactions, row.outside_share) for key, row in nodes.items()
    } == {key: (count, outside[key] / count) for key, count in total.items()}
    found = jobs.out_of_community_uses(spark, rough_dir)
    assert collect_multiset(found, "trans_id", "card", "terminal") == Counter(crossing)

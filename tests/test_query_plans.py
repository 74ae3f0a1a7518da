"""Tests for physical plan properties that affect performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from cardwarden.graphs.traffic import get_card_terminal_edges
from cardwarden.investigation.hop_analysis import hop_routes
from cardwarden.investigation.terminals import points_of_compromise
from cardwarden.models import anomalies
from cardwarden.operators import graph
from cardwarden.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from cardwarden.operators.joins import join_null_safe, skew_join, filter_new_keys
from cardwarden.operators.lookups import materialize_lookup
from cardwarden.operators.prefilter import MAX_BYTES_SETTING, build_prefilter
from cardwarden.operators.salting import with_group_aggregates
from cardwarden.rules.definitions import Rule
from cardwarden.rules.links import enrich
from cardwarden.rules.report import find_fraud_events
from cardwarden.sources.dataset import read_bank, read_table
from cardwarden.sources.inputs import BankTables
from tests.support.compare import collect_multiset


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_skew_join(df) -> bool:
    df.toArrow()
    return "skew=true" in get_executed_plan(df)


@pytest.fixture(scope="module")
def scaled_down(spark):
    """Return a session that simulates large tables: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.coalescePartitions.minPartitionSize": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def skewed_bank(scaled_down, rough_dir) -> BankTables:
    transactions = scaled_down.range(0, 60_000, 1, 8).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS trans_date",
        "IF(id < 30000, 'K0', concat('K', id)) AS card_num",
        "CAST(id AS DECIMAL(18, 2)) AS amt",
        "'SUCCESS' AS oper_result",
        "concat('T', id div 10) AS terminal",
    )
    return BankTables(
        **{**vars(read_bank(scaled_down, rough_dir)), "transactions": transactions}
    )


def test_rules_avoid_cross_joins_python_udfs_and_single_partitions(
    slicing_spark, rough_dir
):
    plan = get_executed_plan(find_fraud_events(read_bank(slicing_spark, rough_dir)))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|SinglePartition", plan
    )


def test_expired_account_rule_prunes_fact_table_columns(spark, rough_dir):
    plan = get_executed_plan(
        find_fraud_events(read_bank(spark, rough_dir), [Rule.EXPIRED_ACCOUNT])
    )
    assert "ReadSchema: struct<trans_date:timestamp_ntz,card_num:string>" in plan


def test_enrich_avoids_sort_merge_join_for_small_dimensions(spark, rough_dir):
    assert "SortMergeJoin" not in get_executed_plan(enrich(read_bank(spark, rough_dir)))


def test_enrich_respects_session_broadcast_threshold(skewed_bank):
    assert "Broadcast" not in get_executed_plan(enrich(skewed_bank))


@pytest.mark.parametrize("analysis", [enrich, points_of_compromise])
def test_aqe_splits_skewed_card_join_partition(skewed_bank, analysis):
    assert has_skew_join(analysis(skewed_bank))


def test_aqe_splits_skewed_join_to_aggregate_only_when_null_safe(skewed_bank):
    df = skewed_bank.transactions
    counts_df = df.groupBy("card_num").count()
    assert not has_skew_join(df.join(counts_df, "card_num"))
    assert has_skew_join(join_null_safe(df, counts_df, ["card_num"], "inner"))


@pytest.fixture(scope="module")
def unassisted(spark):
    """Return a session with auto-broadcast, AQE skew joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "100")
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.skewJoin.enabled": "false",
        "adaptive.coalescePartitions.enabled": "false",
        "maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_max_partition_share(df) -> float:
    partition_sizes = collect_multiset(df, F.spark_partition_id())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_join_balances_hot_and_null_keys_across_partitions(unassisted):
    key_expr = "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 1000) END AS card"
    df = unassisted.range(60_000).selectExpr("string(id) AS trans_id", key_expr)
    cards = unassisted.range(900).selectExpr("string(id) AS card", "id AS holder")
    joined_df = materialize_lookup(cards, "cards").join_to(df, "card", "left")
    assert (
        collect_multiset(joined_df) == collect_multiset(df.join(cards, "card", "left"))
        and get_max_partition_share(joined_df) < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_null_safe_join(unassisted, how):
    left_df = unassisted.range(6000).selectExpr(
        "id", "id % 3 AS a", "IF(id < 5000, NULL, id) AS b"
    )
    right_df = unassisted.sql(
        "VALUES (0, NULL, 'x'), (0, NULL, 'y'), (0, 5001, 'z') AS it(a, b, c)"
    )
    joined_df = skew_join(left_df, right_df, ["a", "b"], how, "id")
    assert "_part" in get_executed_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        join_null_safe(left_df, right_df, ["a", "b"], how)
    )


def anomaly_scores(bank):
    features_df = anomalies.extract_transaction_features(bank)
    return anomalies.score_anomalies(
        features_df, anomalies.build_holder_profiles(features_df)
    )


def components(bank):
    return graph.connected_components(get_card_terminal_edges(bank.transactions))


def core(bank):
    return graph.bipartite_k_core(get_card_terminal_edges(bank.transactions), 1)


def page_rank(bank):
    edges = get_card_terminal_edges(bank.transactions)
    return graph.personalized_page_rank(edges, edges.select("card"), 1, 0.15)


@pytest.mark.parametrize(
    "analysis", [hop_routes, anomaly_scores, components, core, page_rank]
)
def test_joins_distribute_hot_cards_and_terminals_across_tasks(
    unassisted, rough_dir, monkeypatch, analysis
):
    ids_df = unassisted.range(0, 4000, 1, 8)
    bank = read_bank(unassisted, rough_dir)
    bank = replace(
        bank,
        transactions=ids_df.selectExpr(
            "string(id) AS trans_id",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS trans_date",
            "concat('K', IF(id % 2 = 0, 0, id)) AS card_num",
            "CAST(id AS DECIMAL(18, 2)) AS amt",
            "concat('T', IF(id % 2 = 1, 1, id)) AS terminal",
        ),
        terminals=ids_df.selectExpr(
            "concat('T', id) terminal_id", "string(id % 4) terminal_city"
        ),
        cards=bank.cards.limit(1).withColumn("card_num", F.lit("K0")),
    )
    task_row_counts = []
    original_join = type(ids_df).join

    def instrumented_join(*args):
        joined_df = original_join(*args)
        # Skip joins on samples: their size is bounded, but covers most of this small dataset.
        if any("/sample-" in file for file in joined_df.inputFiles()):
            return joined_df
        # Hash every column so the optimizer cannot eliminate the join.
        tasks_df = joined_df.select(
            F.spark_partition_id().alias("task"), F.hash("*").alias("row")
        )
        sizes_df = tasks_df.groupBy("task").agg(
            F.count("*").alias("size"), F.max("row")
        )
        task_row_counts.extend(task.size for task in sizes_df.collect())
        return joined_df

    monkeypatch.setattr(type(ids_df), "join", instrumented_join)
    analysis(bank)
    assert 200 < max(task_row_counts) < 1000


def test_group_aggregates_distribute_skewed_group_across_tasks(unassisted):
    df = unassisted.range(60_000).selectExpr(
        "id", "IF(id < 30000, -1, id div 2) AS key"
    )
    result_df = with_group_aggregates(
        df, "key", "id", F.expr("first < 50000"), first=F.min("id")
    )
    expected = {(-1, 30_000, 0): 30_000} | {
        (key, 2, 2 * key): 2 for key in range(15_000, 25_000)
    }
    assert (
        collect_multiset(result_df, "key", "group_rows", "first") == expected
        and get_max_partition_share(result_df) < 0.15
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    cards = spark.range(20_000).selectExpr(
        "string(id) AS card", "repeat('x', 1000) AS name"
    )
    df = spark.range(10**7).selectExpr("string(id) AS trans_id", "string(id) AS card")
    assert "Broadcast" not in get_executed_plan(
        materialize_lookup(cards, "cards").join_to(df, "card", "left")
    )
    assert "Broadcast" in get_executed_plan(
        materialize_lookup(cards.drop("name"), "cards").join_to(df, "card")
    )


def test_existing_keys_are_prefiltered_by_batch_before_shuffle(unassisted):
    existing_df = unassisted.range(200_000)
    batch_df = unassisted.range(199_500, 200_500)
    candidates_df = build_prefilter(batch_df, ["id"], 1000).thin(existing_df, ["id"])
    assert (
        candidates_df.where("id >= 199500").count() == 500
        and candidates_df.count() < 2500
    )
    new_df = filter_new_keys(batch_df, existing_df, "id")
    assert collect_multiset(new_df) == collect_multiset(
        unassisted.range(200_000, 200_500)
    )
    assert (
        get_executed_plan(filter_new_keys(batch_df, existing_df, "id")).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_prefilter_is_skipped_when_batch_exceeds_capacity(spark):
    session = spark.newSession()
    session.conf.set(MAX_BYTES_SETTING, "128")
    assert build_prefilter(session.range(1000), ["id"], 1000).pages is None
    assert collect_multiset(
        filter_new_keys(session.range(1000), session.range(999), "id")
    ) == {(999,): 1}

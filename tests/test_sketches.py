"""Tests that compare approximate and sampled results with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from cardwarden.investigation.casework import sample_hits
from cardwarden.investigation.jobs import review_sample
from cardwarden.rules.sql import WITH_RULES
from cardwarden.sketches import bloom, jobs, traffic
from tests.support.builders import bank, make_transaction
from tests.support.compare import collect_multiset, run_sql, to_tuples

TRANSACTIONS_WITH_TERMINALS = (
    "fact_transactions LEFT JOIN dim_terminals ON terminal = terminal_id"
)


@pytest.fixture(params=["rough", "sf0.1"])
def folder(request, rough_dir, sample_dir):
    return rough_dir if request.param == "rough" else sample_dir(request.param)


def test_active_card_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT 2 - bit_count(grouping(terminal_city, day)), terminal_city, day, count(*),
                   count(DISTINCT trim(card_num, ' '))
            FROM (SELECT *, trans_date::DATE AS day FROM {TRANSACTIONS_WITH_TERMINALS})
            WHERE day IS NOT NULL AND card_num IS NOT NULL GROUP BY ROLLUP (terminal_city, day)""",
    )
    estimates = {
        row[:4]: row[4] for row in jobs.approx_active_cards(spark, folder).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in to_tuples(exact)
    }


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT terminal_city, oper_type, list(amt ORDER BY amt) FROM {TRANSACTIONS_WITH_TERMINALS}
            WHERE oper_result = 'SUCCESS' AND amt IS NOT NULL GROUP BY 1, 2""",
    )
    amounts_by_group = {row[:2]: row[2] for row in to_tuples(exact)}
    estimates = jobs.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*key, len(amounts_by_group[key])) for key in amounts_by_group
    )
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        tolerance = 0.005 * row.transactions + 1
        for name, quantile in traffic.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.transactions
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    tables = bank(
        spark,
        [
            make_transaction(1, 0, amt=max_amount),
            make_transaction(2, 0, amt=-max_amount),
        ],
    )
    quantiles_df = traffic.estimate_amount_quantiles(
        tables.transactions, tables.terminals
    )
    assert collect_multiset(quantiles_df, "p50", "p99") == {
        (-max_amount, max_amount): 1
    }


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key in exact_counts if exact_counts[key] >= total / 1000} <= set(
        estimates
    )
    assert all(exact_counts[key] >= total / 2000 for key in estimates)
    assert all(
        abs(estimates[key] - exact_counts[key]) <= total / 2000 for key in estimates
    )


def test_heavy_hitters_are_complete_and_within_error_bound(spark, folder):
    rows = jobs.approx_heavy_hitters(spark, folder).collect()
    for kind, key_expr in (("card", "trim(card_num, ' ')"), ("terminal", "terminal")):
        count_query = (
            f"SELECT {key_expr}, count({key_expr}) FROM fact_transactions GROUP BY 1"
        )
        estimates = {
            row.key_value: row.count_estimate for row in rows if row.kind == kind
        }
        assert_heavy_hitters(estimates, dict(to_tuples(run_sql(folder, count_query))))


def test_heavy_hitter_at_threshold_is_detected_among_rare_cards(spark):
    transactions = spark.range(0, 400_000, 1, 5).selectExpr(
        "IF(id < 400, 'heavy', IF(id < 599, 'light', string(id))) AS card_num",
        "string(NULL) AS terminal",
    )
    (heavy_hitter,) = traffic.find_heavy_hitters(transactions).collect()
    assert (
        heavy_hitter[:2] == ("card", "heavy")
        and abs(heavy_hitter.count_estimate - 400) <= 200
    )


def test_blacklist_prescreen_has_no_false_negatives(spark, folder, tmp_path):
    blacklisted = {
        row[0]
        for row in to_tuples(run_sql(folder, "SELECT passport_num FROM feed_blacklist"))
    }
    clients = jobs.blacklist_prescreen(spark, folder, location=str(tmp_path)).collect()
    passports = {row.passport_num for row in clients} - {None}
    candidates = {row.passport_num for row in clients if row.candidate}
    assert len(clients) == run_sql(folder, "FROM dim_clients").num_rows
    assert passports & blacklisted <= candidates <= passports
    assert len(candidates - blacklisted) <= 5 + 0.01 * len(passports - blacklisted)
    filter_df = spark.read.parquet(str(tmp_path / "blacklist_filter")).drop("write")
    assert {dtype for _, dtype in filter_df.dtypes} == {"bigint"}


@pytest.mark.parametrize("listed", [0, 1, 50_000])
def test_bloom_filter_false_positives_are_bounded_across_sizes(spark, listed):
    values_df = spark.range(150_000).selectExpr("id", "string(id) AS value")
    bloom_filter = bloom.build_bloom_filter(values_df.filter(f"id < {listed}"), "value")
    candidates_df = bloom.with_candidate_flag(values_df, "value", bloom_filter).filter(
        "candidate"
    )
    assert candidates_df.filter(f"id < {listed}").count() == listed
    assert candidates_df.count() - listed <= 300


def test_review_sample_is_uniform_with_expected_size_and_weights(spark, folder):
    query = (
        f"{WITH_RULES} SELECT event_type, list(DISTINCT trans_id) FROM hits GROUP BY 1"
    )
    sample = review_sample(spark, folder).collect()
    for event_type, population in to_tuples(run_sql(folder, query)):
        rows = [row for row in sample if row.event_type == event_type]
        sampled_ids = {row.trans_id for row in rows}
        population_size = len(population)
        assert (
            len(sampled_ids & set(population)) == len(rows) == min(200, population_size)
        )
        assert {row[2:] for row in rows} == {
            (population_size, population_size / len(rows))
        }
        assert (
            0.35
            <= len(sampled_ids & set(sorted(population)[: population_size // 2]))
            / len(rows)
            <= 0.65
        )


def test_sample_depends_on_seed_not_row_order(spark):
    hits = spark.range(1000).selectExpr("1 AS event_type", "string(id) AS trans_id")
    assert collect_multiset(sample_hits(hits)) == collect_multiset(
        sample_hits(hits.union(hits).repartition(7))
    )
    assert collect_multiset(sample_hits(hits)) != collect_multiset(
        sample_hits(hits, seed=1)
    )

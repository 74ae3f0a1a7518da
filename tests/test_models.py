"""Tests that the models are accurate on holdout data and do not leak future data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from cardwarden.business_dates import HOLDOUT_START
from cardwarden.models import anomalies, client_risk, jobs, segments, volumes
from cardwarden.rules.sql import WITH_RULES
from tests.support.builders import bank, day, make_df, make_transaction
from tests.support.compare import (
    compute_roc_auc,
    assert_same_table,
    collect_multiset,
    run_sql,
    to_tuples,
)
from tests.support.datasets import generate_edge_case_tables, write_dataset

HOLDOUT_FILTER = f"trans_date >= DATE '{HOLDOUT_START}'"


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    return sample_dir("sf0.1")


def column(data_dir, query):
    return sorted(row[0] for row in to_tuples(run_sql(data_dir, query)))


def test_decline_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    scored = jobs.decline_model(spark, large_dir).toPandas()
    holdout_ids = column(
        large_dir, f"SELECT trans_id FROM fact_transactions WHERE {HOLDOUT_FILTER}"
    )
    assert (
        sorted(scored.trans_id) == holdout_ids and scored.p_reject.between(0, 1).all()
    )
    labeled = scored.dropna(subset="rejected").astype({"rejected": bool})
    assert compute_roc_auc(labeled.p_reject, labeled.rejected) >= 0.70
    assert abs(labeled.p_reject.mean() - labeled.rejected.mean()) <= 0.03


def test_client_risk_model_meets_auc_threshold(spark, large_dir):
    scored = jobs.client_risk_model(spark, large_dir).toPandas()
    flagged_query = f"""{WITH_RULES} SELECT DISTINCT client_id FROM hits
              WHERE event_type >= 3 AND {HOLDOUT_FILTER} AND client_id IS NOT NULL"""
    assert sorted(scored.client_id) == column(large_dir, "FROM dim_clients")
    assert sorted(scored.client_id[scored.later_hit]) == column(
        large_dir, flagged_query
    )
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.risk, scored.later_hit) >= 0.65


def test_city_volume_forecast_meets_wape_threshold(spark, large_dir):
    forecasts = jobs.city_volume_forecast(spark, large_dir).toPandas()
    count_query = f"""SELECT count(terminal_city) FROM fact_transactions
                 JOIN dim_terminals ON terminal = terminal_id WHERE {HOLDOUT_FILTER}"""
    assert [forecasts.actual.sum()] == column(large_dir, count_query)
    assert (
        set(forecasts.groupby("terminal_city").size()) == {7}
        and (forecasts.forecast >= 0).all()
    )
    assert (
        forecasts.forecast - forecasts.actual
    ).abs().sum() <= 0.16 * forecasts.actual.sum()


@pytest.mark.parametrize("first_day", [day(9), day(16), day(23)])
def test_weekly_forecast_is_robust_to_late_rows(spark, sample_dir, first_day):
    forecasts = jobs.city_volume_forecast(
        spark, sample_dir("sf0.01"), as_of=first_day
    ).toPandas()
    assert (
        forecasts.forecast - forecasts.actual
    ).abs().sum() <= 0.16 * forecasts.actual.sum()


def test_volume_and_risk_models_downweight_old_history(spark):
    rows = [("old", day(-400), 100), ("new", day(0), 100)]
    daily_df = make_df(spark, "terminal_city string, event_day date, actual long", rows)
    weekly_df = (
        volumes.forecast_week(daily_df, day(1)).groupBy("terminal_city").sum("forecast")
    )
    forecasts = dict(weekly_df.collect())
    assert 0 < forecasts["old"] < forecasts["new"]
    assert sum(forecasts.values()) == pytest.approx(700, abs=1)

    tables = bank(
        spark, [make_transaction(1, datetime(2022, 1, 1)), make_transaction(2, 0, "K2")]
    )
    hits = tables.transactions.where("trans_id = '1'").selectExpr(
        "'C1' AS client_id", "trans_date"
    )
    old_history, recent_history = (
        client_risk.aggregate_client_history(tables, hits, day(3))
        .orderBy("client_id")
        .collect()
    )
    assert 0 < old_history.uses == old_history.hits < recent_history.uses == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_model_is_persisted(
    spark, sample_dir, tmp_path, scale
):
    model_dir = str(tmp_path / "model")
    result_df = jobs.client_segments(spark, sample_dir(scale), model_dir=model_dir)
    assert collect_multiset(
        segments.with_segment(result_df.drop("segment"), model_dir)
    ) == collect_multiset(result_df)

    clients = result_df.toPandas()
    features = clients[list(segments.SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clients.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(clients)), clients.segment].sum()
    assert inertia <= 0.5 * (scaled**2).to_numpy().sum()


def test_segment_features_count_each_transaction_once_per_client(spark, rough_dir):
    expected_query = f"""{WITH_RULES}
        SELECT client_id, ln(count(*)) AS log_count, avg(ln(amt)) AS mean_log_amt,
               count(*) FILTER (oper_result = 'REJECT') / count(*) AS reject_share,
               count(*) FILTER (hour(trans_date) < 6) / count(*) AS night_share
        FROM (SELECT DISTINCT client_id, trans_id, trans_date, amt, oper_result FROM links)
        WHERE client_id IS NOT NULL AND amt > 0 AND trans_date IS NOT NULL GROUP BY 1"""
    features_df = jobs.client_segments(spark, rough_dir).drop("segment")
    assert_same_table(features_df.toArrow(), run_sql(rough_dir, expected_query))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.decline_model, 1),
        (jobs.client_risk_model, 1),
        (jobs.client_segments, 1),
        (jobs.city_volume_forecast, 0),
        (jobs.transaction_anomaly_scores, 1),
    ],
)
def test_models_handle_empty_history(spark, tmp_path, job, rows):
    tables = {
        "fact_transactions": [make_transaction(1, datetime(2024, 1, 25))],
        "dim_cards": [("K1", "A1")],
        "dim_accounts": [("A1", None, "C1")],
        "dim_clients": [("C1",)],
        "dim_terminals": [("A", None, "Ayr")],
    }
    scored = job(spark, write_dataset(tmp_path, tables)).toPandas()
    assert len(scored) == rows and scored.select_dtypes("number").notna().all(axis=None)


def with_other_results(row):
    return (*row[:5], "SUCCESS" if row[5] == "REJECT" else "REJECT", row[6])


@pytest.mark.parametrize(
    ("job", "columns", "change_future"),
    [
        (
            jobs.decline_model,
            ["trans_id", "p_reject"],
            lambda rows: map(with_other_results, rows),
        ),
        (jobs.client_risk_model, ["client_id", "risk"], lambda rows: []),
        (
            jobs.city_volume_forecast,
            ["terminal_city", "event_day", "forecast"],
            lambda rows: [],
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, rough_dir, tmp_path, job, columns, change_future
):
    tables = generate_edge_case_tables(seed=7)
    rows = tables["fact_transactions"]
    holdout_rows = {row for row in rows if row[1] and row[1].date() >= HOLDOUT_START}
    modified_rows = [row for row in reversed(rows) if row not in holdout_rows] + list(
        change_future(holdout_rows)
    )
    modified_dir = write_dataset(
        tmp_path, {**tables, "fact_transactions": modified_rows}
    )
    predictions = collect_multiset(job(spark, rough_dir), *columns)
    assert predictions and all(row[-1] is not None for row in predictions)
    assert collect_multiset(job(spark, modified_dir), *columns) == predictions


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    rng = random.Random(4)
    base_time = datetime(2024, 1, 1, 13)
    rows = [
        make_transaction(
            f"{card}-{n}",
            base_time + timedelta(days=n),
            card,
            rng.randint(base_amount, 2 * base_amount),
        )
        for card, base_amount in (("K1", 20), ("K2", 90_000))
        for n in range(300)
    ]
    rows += [
        make_transaction("amount", base_time, amt=120_000),
        make_transaction("hour", base_time.replace(hour=3), amt=30),
        make_transaction("place", base_time, amt=30, terminal="B"),
        make_transaction("blank", None, None, None, terminal=None),
        make_transaction("stranger", base_time, "unknown", amt=-500),
    ]
    tables = bank(spark, rows, cards=[("K1", "A1"), ("K1 ", "A1"), ("K2", "A2")])
    features_df = anomalies.extract_transaction_features(tables)
    scores = anomalies.score_anomalies(
        features_df, anomalies.build_holder_profiles(features_df)
    ).toPandas()
    assert len(scores) == len(rows) and (scores.score >= 0).all()
    top_anomalies = scores.nlargest(3, "score")
    assert sorted(top_anomalies.trans_id) == ["amount", "hour", "place"]
    assert list(top_anomalies.main_reason) == list(top_anomalies.trans_id)


def test_anomaly_scores_match_leave_one_out_reference(spark, rough_dir):
    rows = run_sql(
        rough_dir,
        f"""{WITH_RULES}
        SELECT trans_id, [min(client_id), if(min(client_id) IS NULL, card, NULL)] AS holder,
               ln(1 + abs(amt)) AS amount, hour(trans_date) // 3 AS part, terminal_city AS city
        FROM links GROUP BY trans_id, card, amt, trans_date, terminal_city""",
    ).to_pylist()

    def get_non_null(records, name):
        return [record[name] for record in records if record[name] is not None]

    prior = anomalies.PRIOR_STRENGTH
    amounts = get_non_null(rows, "amount")
    time_buckets = get_non_null(rows, "part")
    bucket_priors = [
        (time_buckets.count(bucket) + 1) / (len(time_buckets) + 8)
        for bucket in range(8)
    ]

    def compute_expected_score(row):
        other_rows = [
            other
            for other in rows
            if other["holder"] == row["holder"] and other is not row
        ]
        score = 0.0
        if row["amount"] is not None:
            holder_amounts = get_non_null(other_rows, "amount")
            values = np.array(holder_amounts + amounts)
            weights = [1] * len(holder_amounts) + [prior / len(amounts)] * len(amounts)
            mean = np.average(values, weights=weights)
            variance = np.average((values - mean) ** 2, weights=weights)
            score += (row["amount"] - mean) ** 2 / (
                2 * max(variance, anomalies.MIN_VARIANCE)
            )
        if row["part"] is not None:
            smoothed_counts = [
                get_non_null(other_rows, "part").count(n) + prior * bucket_priors[n]
                for n in range(8)
            ]
            score += math.log(max(smoothed_counts) / smoothed_counts[row["part"]])
        if row["city"] is not None:
            cities = get_non_null(other_rows, "city")
            score -= math.log((cities.count(row["city"]) + 0.5) / (len(cities) + 0.5))
        return score

    actual = (
        jobs.transaction_anomaly_scores(spark, rough_dir)
        .select("trans_id", "score")
        .collect()
    )
    assert len(actual) == len(rows)
    assert dict(actual) == {
        row["trans_id"]: pytest.approx(compute_expected_score(row), abs=1e-9)
        for row in rows
    }

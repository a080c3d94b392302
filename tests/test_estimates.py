"""Tests for sketches and models, checked against brute-force results and a holdout month."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from meterbook import Period
from meterbook.analytics import sketches
from meterbook.models.anomalies import daily_anomaly_scores
from meterbook.models.missing_prices import PriceModel
from meterbook.models.segments import Segments, segment_clients
from meterbook.queries import estimates
from meterbook.schemas import SERVICE_KEYS
from meterbook.sources.tables import table_path
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import collect_sorted_rows, usages, collect_sorted_values

FORECASTS = {
    estimates.predict_missing_prices: "predicted_price",
    estimates.forecast_client_bills: "predicted_cost",
    estimates.predict_client_lapse: "lapse_probability",
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())
    )


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_usages_as_pandas(data_dir) -> pd.DataFrame:
    usages_pdf = pd.read_parquet(table_path(data_dir, "usages")).astype(
        {"quantity": float, "price": float}
    )
    return usages_pdf.assign(
        month=usages_pdf.u_date.dt.year * 12 + usages_pdf.u_date.dt.month
    )


def test_approx_client_counts_are_within_five_percent(spark, data_dir):
    usages_pdf = read_usages_as_pandas(data_dir)
    groups = (
        pd.concat([usages_pdf, usages_pdf.assign(type_id=-1)])
        .groupby(["month", "type_id"])
        .client_id
    )
    clients_by_group = groups.agg(set).to_dict()
    group_sizes = groups.size().to_dict()
    actual_rows = estimates.approx_active_clients(spark, data_dir).fillna(-1).collect()
    assert len(actual_rows) == len(clients_by_group)
    for year, month, type_id, usage_count, *approx_counts in actual_rows:
        recent_clients = [
            clients_by_group.get((year * 12 + month - lag, type_id), set())
            for lag in range(3)
        ]
        assert usage_count == group_sizes[year * 12 + month, type_id]
        assert approx_counts == pytest.approx(
            [len(recent_clients[0]), len(set.union(*recent_clients))], rel=0.05, abs=2
        )


def test_sketches_merge_across_period_range(spark):
    counts_df = sketches.estimate_distinct_clients(
        sketches.client_sketches(usages(spark)), Period(2020, 4), Period(2021, 4)
    )
    assert collect_sorted_rows(counts_df) == [
        (10, 5),
        (20, 3),
        (30, 1),
        (40, 1),
        (None, 5),
    ]


def test_percentile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    quantities = dict(
        iter(
            read_usages_as_pandas(data_dir)
            .query("quantity > 0")
            .groupby(SERVICE_KEYS)
            .quantity
        )
    )
    actual_rows = collect_sorted_rows(
        estimates.approx_quantity_percentiles(spark, data_dir)
    )
    assert [row[:3] for row in actual_rows] == [
        (*service, pct) for service in sorted(quantities) for pct in (50, 90, 95, 99)
    ]
    for type_id, unit, pct, usage_count, estimate in actual_rows:
        values = quantities[type_id, unit]
        assert usage_count == len(values)
        assert (
            100 * (values < estimate).mean() <= pct + 0.5
            and 100 * (values <= estimate).mean() >= pct - 0.5
        )


def test_price_levels_match_ten_backfitting_iterations_in_pandas(spark, data_dir):
    usages_pdf = read_usages_as_pandas(data_dir).query("price > 0")
    log_price = np.log(usages_pdf.price)
    client_effect = 0.0
    market_keys = [usages_pdf.month, usages_pdf.type_id, usages_pdf.unit_of_measure]
    for _ in range(10):
        market_effect = (
            (log_price - client_effect).groupby(market_keys).transform("mean")
        )
        client_effect = (
            (log_price - market_effect).groupby(usages_pdf.client_id).transform("mean")
        )
    expected_pdf = (
        np.exp(client_effect)
        .groupby(usages_pdf.client_id)
        .agg(["size", "first"])
        .reset_index()
    )
    np.testing.assert_allclose(
        collect_sorted_rows(estimates.client_price_levels(spark, data_dir)),
        expected_pdf,
        rtol=1e-9,
    )


def test_segments_are_compact_and_distances_are_to_assigned_centroids(spark, data_dir):
    usages_pdf = read_usages_as_pandas(data_dir)
    counts_pdf = (
        usages_pdf.groupby(["client_id", "type_id"]).size().unstack(fill_value=0)
    )
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    result_pdf = (
        estimates.client_segments(spark, data_dir).toPandas().sort_values("client_id")
    )

    assert result_pdf.usage_count.tolist() == counts_pdf.sum(axis=1).tolist()
    assert result_pdf.main_type_id.tolist() == counts_pdf.idxmax(axis=1).tolist()
    assert set(result_pdf.segment) == set(range(6))
    centroids = np.array(
        [profiles[result_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.segment],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("profile_count", [1, 6])
def test_rare_profiles_get_segments_and_saved_centroids_assign_new_clients(
    spark, tmp_path, profile_count
):
    type_ids = [0] * 200 + list(range(profile_count))
    rows = [
        (client_id, client_id, type_id, "2021-03-01", 1, 1, 1)
        for client_id, type_id in enumerate(type_ids)
    ]
    clients_df, segments = segment_clients(usages(spark, rows))
    segment_by_type = dict(collect_sorted_rows(clients_df, "main_type_id", "segment"))
    assert sorted(segment_by_type.values()) == list(range(profile_count))

    segments.save(spark, tmp_path / "segments")
    new_client_df = usages(
        spark, [(1, 900, 0, "2021-04-01", 1, 1, 1), (2, 900, 77, "2021-04-01", 1, 1, 1)]
    )
    assigned_df = Segments.load(spark, tmp_path / "segments").place(new_client_df)
    assert collect_sorted_rows(assigned_df, "segment", "distance") == [
        (segment_by_type[0], pytest.approx(0.5**0.5))
    ]


def test_predicted_prices_beat_mean_price_baseline_on_holdout_month(spark, large_dir):
    train_pdf = read_usages_as_pandas(large_dir).query(
        "price > 0 and u_date < '2021-04-01'"
    )
    holdout_pdf = (
        estimates.predict_missing_prices(spark, large_dir)
        .dropna()
        .toPandas()
        .astype({"price": float})
    )
    mean_price = holdout_pdf.join(
        train_pdf.groupby(SERVICE_KEYS).price.mean().rename("mean_price"),
        on=SERVICE_KEYS,
    ).mean_price

    def median_relative_error(predictions):
        return (predictions / holdout_pdf.price - 1).abs().median()

    assert len(holdout_pdf) > 1_000
    assert (
        median_relative_error(holdout_pdf.predicted_price)
        < median_relative_error(mean_price.fillna(train_pdf.price.mean())) / 2
    )


def test_predicts_prices_for_unseen_clients_services_and_units(spark):
    noon = "2021-03-01 12:00"
    night = "2021-03-01 03:00"
    future_noon = "2022-01-01 12:00"
    train_rows = [
        # Type 10 is priced at 2 during the day and 0.5 at night; client 3 has a 50% discount.
        (1, 1, 10, noon, 1, 1, "2"),
        (2, 2, 10, noon, 1, 1, "2"),
        (3, 3, 10, noon, 1, 1, "1"),
        (4, 1, 10, night, 1, 1, "0.5"),
        # Type 20 is priced at 8; credits and zero prices are excluded from training.
        (5, 1, 20, noon, 1, 2, "8"),
        (6, 1, 20, noon, 1, 2, "-8"),
        (7, 1, 20, noon, 1, 2, "0"),
    ]
    unpriced_rows = [
        (0, 3, 10, future_noon, 1, 1, None),
        (1, 9, 10, future_noon, 1, 1, None),
        (2, 9, 10, night, 1, 1, None),
        (3, 3, 20, future_noon, 1, 2, None),
        (4, 9, 99, future_noon, 1, 2, None),
        (5, 9, 99, future_noon, 1, 9, None),
    ]
    unpriced_df = usages(spark, unpriced_rows)

    predictions_df = PriceModel.fit(usages(spark, train_rows)).predict(unpriced_df)
    assert collect_sorted_rows(predictions_df, "id", "predicted_price") == list(
        enumerate([1, 2, 0.5, 4, 8, 2])
    )
    assert (
        collect_sorted_values(
            PriceModel.fit(unpriced_df).predict(unpriced_df), "predicted_price"
        )
        == [None] * 6
    )


def test_forecast_beats_last_bill_baseline(spark, large_dir):
    forecast_pdf = (
        estimates.forecast_client_bills(spark, large_dir).toPandas().astype(float)
    )
    assert len(forecast_pdf) > 1_000
    median_errors = forecast_pdf.sub(forecast_pdf.actual_cost, axis=0).abs().median()
    assert median_errors.predicted_cost < 0.9 * median_errors.last_cost


def test_lapse_predictions_meet_minimum_auc(spark, large_dir):
    result_pdf = estimates.predict_client_lapse(spark, large_dir).toPandas()
    lapsed_scores, retained_scores = (
        result_pdf.lapse_probability[result_pdf.lapsed == label].to_numpy()
        for label in (True, False)
    )
    assert result_pdf.lapse_probability.between(0, 1).all()
    assert (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.7


def test_forecasts_report_exact_observed_values(spark, tmp_path):
    rows = [
        (1, 1, 10, "2021-03-31 23:59:59", 2, 1, "3"),
        (2, 1, 10, "2021-04-01", 1, 1, None),
        (3, 2, 10, "2021-03-01", -1, 1, "5"),
        (4, 2, 10, "2021-05-01", 1, 1, "1"),
        (5, 3, 10, "2021-04-02", 1, 1, "1"),
    ]
    data_dir = str(write_tables(tmp_path, usages=rows))
    assert collect_sorted_rows(estimates.forecast_client_bills(spark, data_dir)) == [
        (1, 6, 0, 6.0),
        (2, -5, 0, -5.0),
    ]
    assert collect_sorted_rows(estimates.predict_client_lapse(spark, data_dir)) == [
        (1, 1, False, 0.5),
        (2, 1, True, 0.5),
    ]


@pytest.mark.parametrize("query", FORECASTS)
def test_holdout_month_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query
):
    def perturb_holdout(row):
        usage_id, client_id, type_id, timestamp, quantity, unit, price = row
        if (
            timestamp < "2021-04"
            or query is estimates.predict_missing_prices
            and price != "1.5"
        ):
            return row
        return (
            usage_id,
            client_id if query is estimates.predict_missing_prices else 1,
            type_id,
            timestamp,
            "77",
            unit,
            "77",
        )

    perturbed_dir = str(
        write_tables(
            tmp_path,
            usages=[
                perturb_holdout(row) for row in generate_edge_case_tables()["usages"]
            ],
        )
    )
    original_df, perturbed_df = (
        query(spark, input_dir) for input_dir in (awkward_dir, perturbed_dir)
    )
    predictions = collect_sorted_rows(
        original_df, original_df.columns[0], FORECASTS[query]
    )
    assert predictions == collect_sorted_rows(
        perturbed_df, original_df.columns[0], FORECASTS[query]
    )
    assert predictions and np.isfinite([value for _, value in predictions]).all()


def test_flags_injected_meter_faults_as_anomalies(spark):
    quantities = np.random.default_rng(0).lognormal(0, 0.3, (3, 30)) * [
        [1],
        [1_000],
        [0.01],
    ]
    quantities[0, 9] *= 100
    quantities[1, 19] /= 100
    rows = [
        (0, client_id, 10, datetime(2021, 3, day + 1), f"{quantity:.6f}", 1, None)
        for (client_id, day), quantity in np.ndenumerate(quantities)
    ]
    rows += [
        (0, 7, 10, "2021-03-01", "999999999999", 1, "1"),
        (0, 8, 10, "2021-03-01", "-5", 1, "1"),
    ]
    scored_df = daily_anomaly_scores(usages(spark, rows))
    assert scored_df.where("score IS NOT NULL").count() == 91
    anomalies_df = scored_df.where("is_anomaly").selectExpr(
        "client_id", "day(usage_day)", "score > 0"
    )
    assert collect_sorted_rows(anomalies_df) == [(0, 10, True), (1, 20, False)]


@pytest.mark.parametrize(
    "query",
    [
        *FORECASTS,
        estimates.approx_active_clients,
        estimates.approx_quantity_percentiles,
        estimates.client_price_levels,
        estimates.client_segments,
        estimates.usage_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, str(write_tables(tmp_path))).collect() == []

"""Tests for model accuracy on holdout trips and for target leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array_repeat, col, explode, lit, to_date, when

from farefolio.models.anomalies import anomaly_scores, suspicious_trips
from farefolio.models.demand_forecast import backtest_demand
from farefolio.models.duration import backtest_durations
from farefolio.models.fare import FareModel, backtest_fares, fare_rate_fit
from farefolio.models.features import Features
from farefolio.models.rhythms import zone_demand_clusters
from farefolio.models.tipping import backtest_tipping
from farefolio.queries import models
from farefolio.queries.inputs import read_clean_trips
from farefolio.queries.sql_terms import CALENDAR_CTE, CLEAN_CTE
from farefolio.schema import DROPOFF_TIME, PICKUP_TIME
from farefolio.sources.parquet import read_table
from tests.support import (
    assert_same_rows,
    csv_text,
    run_duckdb_query,
    make_trip,
    make_trips_df,
    collect_tuples,
    write_tables,
)

TRIP_COLUMNS_SQL = f"{PICKUP_TIME}, pulocationid, dolocationid, trip_distance"
LATEST_MONTH_FILTER = "file_month = (SELECT max(file_month) FROM trips)"

# For each query: SQL for the holdout values it must return unchanged, and its prediction bounds.
HOLDOUT_CASES = {
    models.fare_prediction: (
        f"{TRIP_COLUMNS_SQL}, fare_amount FROM clean WHERE {LATEST_MONTH_FILTER}",
        (0.01, 1e6),
    ),
    models.duration_prediction: (
        f"{TRIP_COLUMNS_SQL}, minutes FROM clean WHERE {LATEST_MONTH_FILTER}",
        (0, 1e6),
    ),
    models.tip_likelihood: (
        f"""{PICKUP_TIME}, pulocationid, fare_amount, tip_amount > 0 FROM clean
        WHERE {LATEST_MONTH_FILTER} AND payment_type = 1 AND tip_amount IS NOT NULL""",
        (0, 1),
    ),
    models.zone_demand_forecast: (
        f"""known.pulocationid, hour_start, count({PICKUP_TIME})
        FROM (SELECT DISTINCT pulocationid FROM clean JOIN calendar ON day = pickup_date
              WHERE pulocationid IS NOT NULL
                AND day <= (SELECT max(day) - 7 FROM calendar)) AS known
        JOIN clock_hours ON hour_start >= (SELECT max(day) - 6 FROM calendar)
        LEFT JOIN clean
          ON clean.pulocationid = known.pulocationid AND date_trunc('hour', {PICKUP_TIME}) = hour_start
        GROUP BY 1, 2""",
        (0, 1e6),
    ),
}


def replace_june_values(replacement, column):
    return when(col("file_month") == date(2024, 6, 1), replacement).otherwise(
        col(column)
    )


@pytest.fixture(scope="module")
def trips(spark, medium_dir):
    return read_table(spark, medium_dir, "trips")


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", HOLDOUT_CASES)
def test_every_holdout_row_gets_a_prediction_within_bounds(
    spark, request, tables, query
):
    data_dir = request.getfixturevalue(tables)
    holdout_sql, (low, high) = HOLDOUT_CASES[query]
    result_df = query(spark, data_dir)
    expected = run_duckdb_query(
        data_dir, f"WITH {CLEAN_CTE}, {CALENDAR_CTE} SELECT {holdout_sql}"
    ).fetchall()
    assert_same_rows(result_df.drop(result_df.columns[-1]), expected)
    assert all(low <= row[-1] <= high for row in collect_tuples(result_df))


@pytest.mark.parametrize(
    ("query", "only_example"),
    [
        (models.fare_prediction, 10),
        (models.duration_prediction, 10),
        (models.tip_likelihood, 1),
    ],
)
def test_predicts_null_with_no_training_rows_and_the_label_with_one(
    spark, tmp_path, query, only_example
):
    holdout_trip = make_trip("2024-02-01 09:00", 25, fare_amount=30.0)
    (untrained,) = collect_tuples(
        query(spark, write_tables(tmp_path / "none", trips=[holdout_trip]))
    )
    (trained,) = collect_tuples(
        query(spark, write_tables(tmp_path / "one", trips=[make_trip(), holdout_trip]))
    )
    assert untrained[-1] is None
    assert trained[-1] == pytest.approx(only_example)


def test_fare_model_halves_baseline_error_and_reports_metrics(
    trips, medium_dir, tmp_path
):
    predictions = backtest_fares(trips).report(str(tmp_path)).toPandas()
    sql = f"WITH {CLEAN_CTE} SELECT median(fare_amount) FROM clean WHERE NOT {LATEST_MONTH_FILTER}"
    ((median,),) = run_duckdb_query(medium_dir, sql).fetchall()
    model_mae = (predictions.fare_amount - predictions.predicted_fare).abs().mean()
    baseline_mae = (predictions.fare_amount - median).abs().mean()
    assert model_mae <= baseline_mae / 2
    header, scores = csv_text(tmp_path / "scores").splitlines()
    assert header == "held_out,model_mae,baseline_mae"
    assert list(map(float, scores.split(","))) == pytest.approx(
        [len(predictions), model_mae, baseline_mae], 1e-3
    )


def test_holdout_fares_do_not_leak_into_predictions(spark, small_dir):
    trips_df = read_table(spark, small_dir, "trips")
    perturbed_df = trips_df.withColumn(
        "fare_amount", replace_june_values(col("fare_amount") * 9, "fare_amount")
    )
    predictions = [
        backtest_fares(df).predictions.drop("fare_amount")
        for df in (trips_df, perturbed_df)
    ]
    assert_same_rows(predictions[0], collect_tuples(predictions[1]))


def test_model_save_preserves_predictions_and_rejects_overwrite(
    spark, small_dir, tmp_path
):
    clean_df = read_clean_trips(spark, small_dir)
    path = str(tmp_path / "model")
    model = FareModel.fit(clean_df)
    model.save(spark, path)
    assert collect_tuples(
        FareModel.load(spark, path).predict(clean_df)
    ) == collect_tuples(model.predict(clean_df))
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_regression_with_categorical_features_is_solved_in_closed_form(spark):
    numeric_col = col("id") % 10
    category_col = col("id") % 7
    features = Features(
        numbers=[numeric_col], codes=[category_col], bands=[numeric_col]
    )
    train_df = spark.range(700).withColumns(
        {"label": 2.0 * numeric_col + category_col, "weight": lit(1.0)}
    )
    regression = LinearRegression(
        regParam=1e-4, standardization=False, weightCol="weight"
    )
    model = features.fit(features.pool(train_df)[0], regression).stages[-1]
    assert (model.numFeatures, model.summary.totalIterations) == (8, 0)
    assert model.coefficients[0] == pytest.approx(2, rel=1e-3)


@pytest.mark.parametrize(
    "locations", [(1, 308), range(1, 5000)], ids=["two", "thousands"]
)
def test_saved_model_predicts_location_specific_fares(spark, tmp_path, locations):
    rows = [
        make_trip(pulocationid=zone_id, fare_amount=10.0 if zone_id % 2 else 60.0)
        for zone_id in locations
    ]
    train_df = make_trips_df(spark, rows).withColumn(
        "copy", explode(array_repeat(lit(0), 100))
    )
    FareModel.fit(train_df).save(spark, str(tmp_path / "model"))
    test_df = make_trips_df(
        spark, [make_trip(pulocationid=zone_id) for zone_id in (1, 308, 10**6, None)]
    )
    predictions = (
        FareModel.load(spark, str(tmp_path / "model")).predict(test_df).toPandas()
    )
    assert list(predictions.predicted_fare) == pytest.approx(
        [10, 60, 24.5, 24.5], rel=0.03
    )


def test_duration_model_halves_baseline_error_without_dropoff_leakage(
    spark, trips, medium_dir
):
    weather_df = read_table(spark, medium_dir, "weather")
    backtest = backtest_durations(trips, weather_df)
    (scores,) = backtest.scores().collect()
    predictions = backtest.predictions.toPandas()
    median_error = (predictions.minutes - predictions.predicted_minutes).abs().median()
    assert scores.model_median_error == pytest.approx(median_error, rel=0.01)
    assert median_error <= scores.baseline_median_error / 2

    delayed_dropoff = col(DROPOFF_TIME) + (col(DROPOFF_TIME) - col(PICKUP_TIME))
    perturbed = backtest_durations(
        trips.withColumn(
            DROPOFF_TIME, replace_june_values(delayed_dropoff, DROPOFF_TIME)
        ),
        weather_df,
    )
    assert_same_rows(
        perturbed.predictions.drop("minutes"),
        collect_tuples(backtest.predictions.drop("minutes")),
    )


def test_tipping_model_discriminates_and_is_calibrated(trips):
    backtest = backtest_tipping(trips)
    predictions = backtest.predictions.toPandas()
    positives = predictions.tipped.sum()
    u_statistic = (
        predictions.tip_probability.rank()[predictions.tipped].sum()
        - positives * (positives + 1) / 2
    )
    auc = u_statistic / positives / (len(predictions) - positives)
    assert auc >= 0.65
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.03
    )
    assert backtest.scores().first().auc == pytest.approx(auc, abs=0.001)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(trips):
    backtest = backtest_demand(trips)
    (scores,) = backtest.scores().collect()
    assert scores.model_rmse < scores.baseline_rmse
    assert scores.forecast_total == pytest.approx(scores.actual_total, rel=0.2)
    train_only_forecast_df = backtest_demand(
        trips.filter(to_date(PICKUP_TIME) < date(2024, 6, 24))
    ).predictions
    assert_same_rows(
        train_only_forecast_df.drop("actual_trips"),
        collect_tuples(backtest.predictions.drop("actual_trips")),
    )


def test_forecast_is_robust_to_one_off_demand_spike(spark, trips):
    spike_df = make_trips_df(spark, [make_trip("2024-06-05 08:00")] * 15_000)
    (scores,) = backtest_demand(trips.unionByName(spike_df)).scores().collect()
    assert scores.model_rmse < scores.baseline_rmse
    assert scores.forecast_total == pytest.approx(scores.actual_total, rel=0.2)


def test_fare_rates_match_dense_least_squares_fit(spark, any_dir):
    sql = f"""
    WITH {CLEAN_CTE}
    SELECT ratecodeid, list([1, trip_distance, minutes, fare_amount])
    FROM clean WHERE trip_distance <= 100 AND minutes <= 180 GROUP BY 1
    """
    expected = []
    for code, rows in run_duckdb_query(any_dir, sql).fetchall():
        solution, _, rank, _ = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )
        expected.append(
            (
                code,
                len(rows),
                *(solution.round(6).tolist() if rank == 3 else [None] * 3),
            )
        )
    assert_same_rows(models.fare_rate_fit(spark, any_dir), expected)


def test_fare_rates_are_null_for_rank_deficient_inputs(spark):
    trips_by_code = {
        1: [(1.0, 5), (2.0, 5), (2.0, 9)],
        2: [(1.0, 5), (2.0, 9)],
        3: [(0.1, minutes) for minutes in range(1, 30)],
        4: [(0.1 * step, 3 + 7 * step) for step in range(1, 20)],
    }
    rows = [
        make_trip(
            minutes=minutes,
            trip_distance=miles,
            ratecodeid=code,
            fare_amount=3 + 2 * miles + minutes / 2,
        )
        for code, pairs in trips_by_code.items()
        for miles, minutes in pairs
    ]
    expected_null_rows = [
        (code, len(trips_by_code[code]), None, None, None) for code in (2, 3, 4)
    ]
    rates_df = fare_rate_fit(make_trips_df(spark, rows).repartition(3))
    assert_same_rows(rates_df, [(1, 3, 3.0, 2.0, 0.5), *expected_null_rows])


def test_demand_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    sql = f"WITH {CLEAN_CTE} SELECT pulocationid, pickup_hour FROM clean WHERE pulocationid IS NOT NULL"
    counts = run_duckdb_query(medium_dir, sql).df().value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_df = models.zone_demand_clusters(spark, medium_dir)
    assignments = result_df.toPandas().set_index("pulocationid").sort_index()
    assert assignments.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in assignments.groupby("cluster_id")
    )
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert len(centroids) == 4
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[assignments.cluster_id].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert assignments.distance.values == pytest.approx(assigned_distances)
    assert (assigned_distances <= nearest_distances + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean()).values ** 2
    ).sum()

    repartitioned_df = read_clean_trips(spark, medium_dir).repartition(5, "fare_amount")
    assert_same_rows(zone_demand_clusters(repartitioned_df), collect_tuples(result_df))


@pytest.mark.parametrize(
    ("peak_hours", "cluster_ids"),
    [
        ([], []),
        ([8], [0]),
        ([8, 8], [0, 0]),
        ([8, 9, 8], [0, 1, 0]),
        ([1, 1, 2, 3, 4], [0, 0, 2, 3, 4]),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(
    spark, tmp_path, peak_hours, cluster_ids
):
    rows = [
        make_trip(f"2024-01-01 0{hour}:00", pulocationid=zone_id)
        for zone_id, hour in enumerate(peak_hours)
    ]
    result_df = models.zone_demand_clusters(
        spark, write_tables(tmp_path, trips=rows * 50)
    )
    assert_same_rows(
        result_df,
        [
            (zone_id, 50, cluster_id, 0.0)
            for zone_id, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_injected_anomalies_are_detected_and_explained(spark, medium_dir):
    shared_fields = {
        "pickup": "2024-07-04 12:00",
        "pulocationid": 901,
        "dolocationid": 902,
    }
    anomalies = {
        "fare": make_trip(**shared_fields, fare_amount=400.0),
        "duration": make_trip(**shared_fields, minutes=1400),
        "distance": make_trip(
            **shared_fields,
            minutes=95,
            trip_distance=40.0,
            fare_amount=125.0,
            tip_amount=25.0,
        ),
        "tip": make_trip(**shared_fields, tip_amount=150.0),
    }
    clean_df = read_clean_trips(spark, medium_dir)
    injected_df = make_trips_df(
        spark, [*anomalies.values(), *[make_trip(**shared_fields)] * 30]
    )
    flagged = (
        suspicious_trips(clean_df.unionByName(injected_df))
        .toPandas()
        .sort_values("rank")
    )
    assert sorted(flagged[flagged.pulocationid == 901].main_aspect) == sorted(anomalies)
    assert flagged.score.is_monotonic_decreasing and flagged["rank"].iloc[0] == 1
    assert len(flagged) < 0.02 * clean_df.count()


def test_every_clean_trip_gets_a_finite_anomaly_score(spark, any_dir):
    clean_df = read_clean_trips(spark, any_dir)
    scores = [
        score for (score,) in collect_tuples(anomaly_scores(clean_df).select("score"))
    ]
    assert len(scores) == clean_df.count()
    assert all(map(math.isfinite, scores))
    assert models.trip_anomaly_scores(spark, any_dir).count() == sum(
        score > 5 for score in scores
    )

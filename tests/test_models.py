"""Test that models beat simple baselines on holdout dates and handle dirty input data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tarmac.model import BOOKINGS, FLIGHTS, MID_MONTH
from tarmac.models import TRAINING_END, queries, segments
from tarmac.models.demand import forecast_demand
from tarmac.models.fares import price_bookings
from tarmac.models.propensity import premium_propensity
from tarmac.models.recommendations import recommend_destinations
from tarmac.plans.star import StarSchema
from tests import feeds
from tests.comparing import assert_same_rows, collect_sorted_rows, run_reference_sql


@pytest.fixture(scope="module")
def gold_tables(spark, data_dir):
    return StarSchema(spark, str(data_dir / "sf0.01")).stored(BOOKINGS, FLIGHTS)


@pytest.fixture(scope="module")
def messy_tables(spark, messy_folder):
    return StarSchema(spark, messy_folder).stored(BOOKINGS, FLIGHTS)


def collect_trips(tables) -> list:
    bookings_df, flights_df = tables
    return (
        bookings_df.dropna(subset=["booking_date"])
        .join(flights_df, "flight_id")
        .collect()
    )


def read_metrics(spark, output_dir) -> dict:
    return spark.read.parquet(f"{output_dir}/metrics").first().asDict()


def auc(labels_and_scores) -> float:
    labels, scores = map(np.array, zip(*labels_and_scores))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_fare_model_halves_median_baseline_error(spark, gold_tables, tmp_path):
    sales = [trip for trip in collect_trips(gold_tables) if (trip.amount_eur or 0) > 0]
    holdout = {
        trip.booking_id: trip.amount_eur
        for trip in sales
        if trip.booking_date > TRAINING_END
    }
    median_fare = np.median(
        [trip.amount_eur for trip in sales if trip.booking_id not in holdout]
    )

    ids, actual, predicted = zip(*price_bookings(*gold_tables, str(tmp_path)).collect())
    assert sorted(zip(ids, actual)) == sorted(holdout.items())
    error = np.median(np.abs(np.divide(predicted, actual) - 1))
    assert error <= 0.5 * np.median(np.abs(median_fare / np.array(actual) - 1))
    assert read_metrics(spark, tmp_path)["median_error"] == pytest.approx(
        error, rel=0.02
    )


def test_propensity_ranks_next_weeks_premium_bookers_first(
    spark, gold_tables, tmp_path
):
    bookings = gold_tables[0].dropna(subset=["passenger_id", "booking_date"]).collect()
    train_counts = Counter(
        b.passenger_id for b in bookings if b.booking_date <= TRAINING_END
    )
    premium_ids = {
        b.passenger_id
        for b in bookings
        if 0 < (b.booking_date - TRAINING_END).days <= 7
        and b.seat_class in ("Business", "First")
    }
    scored = collect_sorted_rows(premium_propensity(gold_tables[0], str(tmp_path)))
    assert [row[:3] for row in scored] == [
        (p, n, p in premium_ids) for p, n in sorted(train_counts.items())
    ]
    auc_score = auc(row[2:] for row in scored)
    assert auc_score >= 0.75
    assert read_metrics(spark, tmp_path)["auc"] == pytest.approx(auc_score)


def test_withdrawal_risk_ranks_withdrawn_flights_first(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_sql = """
        SELECT flight_id, max(snapshot_date) < '2025-09-30' FROM result
        GROUP BY flight_id HAVING bool_or(snapshot_date = '2025-09-15') ORDER BY flight_id
    """
    scored = collect_sorted_rows(queries.flight_withdrawal_risk(spark, input_dir))
    assert [row[:2] for row in scored] == run_reference_sql(
        input_dir, "flight_snapshots", labels_sql
    )
    assert auc(row[1:] for row in scored) >= 0.68


def test_forecast_beats_four_week_mean_baseline(gold_tables, tmp_path):
    counts = Counter(
        (t.airline, t.booking_date) for t in collect_trips(gold_tables) if t.airline
    )
    airlines = sorted(
        {airline for airline, booking_date in counts if booking_date <= TRAINING_END}
    )
    forecast_dates = [TRAINING_END + timedelta(days) for days in range(1, 8)]

    predictions = collect_sorted_rows(forecast_demand(*gold_tables, str(tmp_path)))
    assert [row[:3] for row in predictions] == [
        (a, d, counts[a, d]) for a in airlines for d in forecast_dates
    ]
    baseline_dates = [TRAINING_END - timedelta(days) for days in range(28)]
    means = {
        airline: np.mean([counts[airline, d] for d in baseline_dates])
        for airline in airlines
    }
    error = sum(abs(forecast - actual) for _, _, actual, forecast in predictions)
    assert error <= 0.9 * sum(
        abs(means[airline] - actual) for airline, _, actual, _ in predictions
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, gold_tables, tmp_path):
    segments_pdf = segments.segment_passengers(gold_tables[0], str(tmp_path)).toPandas()
    points = segments_pdf[list(segments.FEATURES)].to_numpy()
    points, labels = points / points.std(axis=0), segments_pdf["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * (
        (points - points.mean(0)) ** 2
    ).sum()
    assert spark.read.parquet(f"{tmp_path}/segments").count() == 5


def test_segment_features_count_positive_fares_and_exact_labels_only(spark):
    bookings = [
        ("P1", 10.0, "First", "Mobile"),
        ("P1", 100.0, "business", "Web"),
        ("P1", 1000.0, None, None),
        ("P1", 0.0, "Business", "Web"),
        ("P2", None, "First", "Web"),
        (None, 5.0, "First", "Web"),
    ]
    schema = "passenger_id string, amount_eur double, seat_class string, booking_channel string"
    features_df = segments.build_booking_features(
        spark.createDataFrame(bookings, schema)
    )
    assert_same_rows(features_df, [("P1", np.log(3), np.log(100), 1 / 3, 2 / 3)])


@pytest.mark.parametrize(
    ("tables", "min_lift"), [("gold_tables", 1.1), ("messy_tables", 1)]
)
def test_recommendations_exclude_visited_and_beat_popularity_baseline(
    spark, request, tmp_path, tables, min_lift
):
    tables = request.getfixturevalue(tables)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for trip in collect_trips(tables):
        if trip.passenger_id and trip.destination_airport_id:
            split = train if trip.booking_date <= TRAINING_END else holdout
            split[trip.passenger_id].add(trip.destination_airport_id)
    visitor_counts = Counter(
        airport for visited in train.values() for airport in visited
    )
    by_popularity = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )

    recommendations = defaultdict(list)
    for passenger, rank, airport in collect_sorted_rows(
        recommend_destinations(*tables, str(tmp_path))
    ):
        recommendations[passenger].append(airport)
        assert rank == len(recommendations[passenger]) and passenger in train

    nb_hits = nb_baseline_hits = 0
    for passenger, visited in train.items():
        candidates = [airport for airport in by_popularity if airport not in visited]
        valid_recommendations = set(recommendations[passenger]) & set(candidates)
        assert (
            len(recommendations[passenger])
            == len(valid_recommendations)
            == len(candidates[:5])
        )
        nb_hits += bool(holdout[passenger] & set(recommendations[passenger]))
        nb_baseline_hits += bool(holdout[passenger] & set(candidates[:5]))
    assert nb_hits >= min_lift * nb_baseline_hits
    metrics = read_metrics(spark, tmp_path)
    assert (metrics["nb_hits"], metrics["nb_baseline_hits"]) == (
        nb_hits,
        nb_baseline_hits,
    )


@pytest.mark.parametrize(
    ("model", "actual"),
    [
        (price_bookings, "amount_eur"),
        (
            lambda bookings_df, _, output_dir: premium_propensity(
                bookings_df, output_dir
            ),
            "booked_premium",
        ),
        (forecast_demand, "nb_bookings"),
    ],
)
def test_predictions_on_dirty_data_are_finite_and_have_no_data_leakage(
    messy_tables, tmp_path, model, actual
):
    bookings_df, flights_df = messy_tables
    is_holdout = col("booking_date") > TRAINING_END
    scaled_holdout_df = bookings_df.where(is_holdout).withColumn(
        "amount_eur", col("amount_eur") * 3
    )
    extra_df = scaled_holdout_df.withColumns(
        {"seat_class": lit("First"), "amount_eur": lit(None)}
    )
    perturbed_df = (
        bookings_df.where(~is_holdout)
        .unionByName(scaled_holdout_df)
        .unionByName(extra_df)
    )

    original_preds = collect_sorted_rows(
        model(bookings_df, flights_df, f"{tmp_path}/first").drop(actual)
    )
    perturbed_preds = collect_sorted_rows(
        model(perturbed_df, flights_df, f"{tmp_path}/second").drop(actual)
    )
    assert original_preds and all(0 <= row[-1] < np.inf for row in original_preds)
    assert perturbed_preds == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-6)) for row in original_preds
    ]


def test_recommendations_have_no_data_leakage(messy_tables, tmp_path):
    bookings_df, flights_df = messy_tables
    train_df = bookings_df.where(col("booking_date") <= TRAINING_END)
    expected = collect_sorted_rows(
        recommend_destinations(train_df, flights_df, f"{tmp_path}/history")
    )
    assert expected and expected == collect_sorted_rows(
        recommend_destinations(bookings_df, flights_df, f"{tmp_path}/all")
    )


def test_withdrawal_risk_has_no_data_leakage(spark, messy_folder, tmp_path):
    flights = feeds.messy_tables(seed=1)["flights"]
    history = [record for record in flights if record["snapshot_date"] <= MID_MONTH]
    expected, actual = (
        collect_sorted_rows(
            queries.flight_withdrawal_risk(spark, input_dir).drop("withdrawn")
        )
        for input_dir in (feeds.write_tables(tmp_path, flights=history), messy_folder)
    )
    assert expected and actual == [
        (key, pytest.approx(risk, rel=1e-6)) for key, risk in expected
    ]

"""Tests that anomaly detectors find injected outliers, match reference implementations and are deterministic."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tallyhouse.errors import UnknownModelError
from tallyhouse.jobs import evaluation, training
from tallyhouse.models.isolation_forest import DEPTH
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.features import (
    ANOMALY_FEATURES,
    FEATURE_SETS,
    anomaly_features,
)
from tallyhouse.queries import anomalies
from tests.support.comparison import compute_denoising_errors
from tests.support.rows import collect_by_key, ledger, transaction, values

INJECTED_ANOMALY_IDS = [f"planted{n}" for n in range(5)]
BASIC_FEATURES = FEATURE_SETS["basic"]


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return 1000 valid transactions, including five outliers at 10x the usual amount, plus two invalid rows."""
    rng = Random(5)

    def make_purchase(multiplier: int, **overrides) -> dict:
        tx_time = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(200_000))
        fields = {
            "merchant": rng.choice(["x", "y", "y", None]),
            "mcc": rng.choice(["5411", "5812", None]),
        }
        return transaction(
            tx_time,
            multiplier * rng.uniform(40, 60),
            category=fields["merchant"],
            **fields,
            **overrides,
        )

    rows = [make_purchase(1) for _ in range(995)] + [
        make_purchase(10, tx_id=tx_id) for tx_id in INJECTED_ANOMALY_IDS
    ]
    return [*rows, transaction(None, 1), transaction("2024-02-01", None)]


@pytest.fixture(scope="module")
def matrix(spark, records) -> np.ndarray:
    """Return the anomaly feature matrix, sorted by transaction ID."""
    rows = values(anomaly_features(ledger(spark, records)), "tx_id", *ANOMALY_FEATURES)
    return np.array([row[1:] for row in rows], dtype=float)


def scaled(matrix: np.ndarray, offset: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (matrix - offset) / np.where(scale > 0, scale, 1)


def collect_sorted_by_id(df, column: str) -> np.ndarray:
    return np.array([value for _, value in values(df, "tx_id", column)])


def test_feature_scaling_matches_numpy_and_is_saved(spark, records, matrix, store):
    scaled_df = training.scale_features(ledger(spark, records), store)
    standardized = scaled(matrix, matrix.mean(axis=0), matrix.std(axis=0))
    min_max = scaled(matrix, matrix.min(axis=0), np.ptp(matrix, axis=0))
    np.testing.assert_allclose(
        collect_sorted_by_id(scaled_df, "standardized"), standardized, atol=1e-10
    )
    np.testing.assert_allclose(
        collect_sorted_by_id(scaled_df, "min_max"), min_max, atol=1e-12
    )
    assert store.load("feature_scaling").means == pytest.approx(matrix.mean(axis=0))


@pytest.mark.parametrize("features", FEATURE_SETS)
def test_isolation_forest_flags_ten_percent_including_all_injected_anomalies(
    spark, records, store, features
):
    scored_df = training.train_isolation_forest(
        ledger(spark, records), store, features=FEATURE_SETS[features]
    )
    rows_by_id = collect_by_key(scored_df, "tx_id")

    assert len(rows_by_id) == 1000
    assert all(rows_by_id[tx_id].is_anomaly for tx_id in INJECTED_ANOMALY_IDS)
    assert all(0 < row.anomaly_score <= 1 for row in rows_by_id.values())
    assert all(
        row.is_anomaly == (row.anomaly_score > row.threshold)
        for row in rows_by_id.values()
    )
    assert (
        sum(row.is_anomaly for row in rows_by_id.values())
        == store.runs().first().metrics["anomalies_found"]
        == 100
    )


def test_isolation_forest_scores_match_reference_tree_traversal(
    spark, records, matrix, store
):
    scored_df = training.train_isolation_forest(ledger(spark, records), store)
    forest = store.load("isolation_forest")

    def get_path_length(point, split_features, split_values, path_lengths) -> float:
        node = 1
        while node < 2**DEPTH:
            node = 2 * node + int(point[split_features[node]] > split_values[node])
        return path_lengths[node - 2**DEPTH]

    trees = list(zip(forest.split_features, forest.split_values, forest.path_lengths))
    points = scaled(matrix, matrix.mean(axis=0), matrix.std(axis=0))
    expected = [
        2 ** -np.mean([get_path_length(point, *tree) for tree in trees])
        for point in points
    ]
    assert len(trees) == 100
    assert collect_sorted_by_id(scored_df, "anomaly_score") == pytest.approx(expected)


def test_isolation_forest_is_independent_of_row_order_and_partitioning(
    spark, records, store
):
    baseline_df = training.train_isolation_forest(
        ledger(spark, records), store, features=BASIC_FEATURES
    )
    shuffled_df = training.train_isolation_forest(
        ledger(spark, records[::-1]).repartition(7), store, features=BASIC_FEATURES
    )
    assert collect_by_key(baseline_df, "tx_id") == collect_by_key(shuffled_df, "tx_id")


@pytest.mark.parametrize(
    "train", [training.train_isolation_forest, training.train_autoencoder]
)
@pytest.mark.parametrize("copies", [1, 30])
def test_identical_rows_are_scored_but_not_flagged(spark, store, train, copies):
    scored_df = train(
        ledger(spark, [transaction("2025-03-01", 5) for _ in range(copies)]), store
    )
    ((score, is_anomaly),) = set(values(scored_df, "anomaly_score", "is_anomaly"))
    assert 0 <= score <= 1 and not is_anomaly


@pytest.mark.parametrize("size", [10, 32])
def test_autoencoder_reconstruction_error_matches_optimal_linear_denoiser(
    spark, records, matrix, store, size
):
    scored_df = training.train_autoencoder(
        ledger(spark, records), store, encoding_dim=size
    )

    errors = compute_denoising_errors(matrix, size)
    assert collect_sorted_by_id(scored_df, "anomaly_score") == pytest.approx(
        errors, abs=1e-6
    )
    assert list(collect_sorted_by_id(scored_df, "is_anomaly")) == list(
        errors > np.percentile(errors, 95)
    )
    assert store.load("autoencoder").encoding_dim == size
    assert set(INJECTED_ANOMALY_IDS) <= set(
        values(scored_df.filter("is_anomaly"), "tx_id")
    )


def test_diagnostic_histograms_count_all_scores_and_are_saved_with_run_ids(
    spark, records, matrix, store
):
    histograms_df = evaluation.compute_detector_diagnostics(
        ledger(spark, records), store
    )
    bins = values(
        histograms_df.filter("model_name = 'autoencoder' AND score_group = 'all'"),
        "bin_no",
        "score_count",
    )
    assert [count for _, count in bins] == list(
        np.histogram(compute_denoising_errors(matrix, 10), 50)[0]
    )
    totals_df = histograms_df.groupBy("model_name", "score_group").sum("score_count")
    assert [total for *_, total in values(totals_df, *totals_df.columns)] == [
        1000,
        50,
        950,
        1000,
        100,
        900,
    ]
    assert set(
        values(store.table(evaluation.HISTOGRAMS_TABLE).read(), "run_id")
    ) == set(values(store.runs(), "run_id"))


def test_detectors_are_evaluated_against_labelled_anomalies(spark, records, store):
    labelled_df = ledger(spark, records).selectExpr(
        "*", "tx_id LIKE 'planted%' AS known"
    )
    metrics_df = evaluation.evaluate_detectors(labelled_df, store, "known")
    assert set(
        values(metrics_df, "model_name", "precision_score", "recall_score", "f1_score")
    ) == {
        ("autoencoder", 5 / 50, 1, 10 / 55),
        ("isolation_forest", 5 / 100, 1, 10 / 105),
    }


def test_model_validation_uses_chronological_split_without_leakage(
    spark, records, matrix, store
):
    results_df = evaluation.validate_models(ledger(spark, records), store)
    sorted_records = sorted(records[:1000], key=lambda row: row["tx_id"])
    is_train = (
        np.argsort([row["tx_time"] for row in sorted_records], kind="stable").argsort()
        < 800
    )
    errors = compute_denoising_errors(matrix, 10, is_train)

    rows = values(
        results_df.filter("model_name = 'autoencoder'"),
        "example_id",
        "data_split",
        "squared_error",
        "loss",
    )
    _, splits, squared_errors, losses = zip(*rows)
    assert list(splits) == list(np.where(is_train, "train", "validation"))
    assert squared_errors == pytest.approx(errors, abs=1e-6)
    assert losses == pytest.approx(
        np.where(is_train, errors[is_train].mean(), errors[~is_train].mean()), abs=1e-6
    )
    days = values(
        results_df.filter("model_name = 'sequence'"), "example_id", "data_split"
    )
    assert (
        days[0][0] == "2024-01-31"
        and [split for _, split in days] == ["train"] * 87 + ["validation"] * 22
    )


def test_higher_contamination_lowers_threshold(spark, records):
    sweep_df = training.sweep_contamination(ledger(spark, records))
    by_threshold = values(
        sweep_df, "threshold", "contamination_pct", "anomalies_detected", "is_best"
    )
    assert [row[1:] for row in by_threshold] == [
        (20, 200, False),
        (15, 150, False),
        (10, 100, True),
        (5, 50, False),
    ]


def test_saved_detector_reproduces_training_scores_on_subset(spark, records, store):
    expected = collect_by_key(
        training.train_isolation_forest(
            ledger(spark, records), store, "live", BASIC_FEATURES
        ),
        "tx_id",
    )
    scored_df = training.score_transactions(
        ledger(spark, records[990:]), ModelStore(spark, store.root), "live"
    )

    actual = collect_by_key(scored_df.drop("model_name"), "tx_id")
    assert len(actual) == 10
    assert actual == {tx_id: expected[tx_id] for tx_id in actual}
    with pytest.raises(UnknownModelError, match="'missing'.*live"):
        training.score_transactions(ledger(spark, records), store, "missing")


@pytest.mark.parametrize(
    "query", [anomalies.train_anomaly_model, anomalies.isolation_anomalies]
)
def test_largest_sample_transactions_are_flagged(spark, data_root, query):
    flags = [
        flag
        for _, flag in values(
            query(spark, str(data_root / "sf0.01")), "amount", "is_anomaly"
        )
    ]
    assert np.mean(flags) == pytest.approx(0.1, abs=0.001)
    assert np.mean(flags[-len(flags) // 1000 :]) >= 0.9

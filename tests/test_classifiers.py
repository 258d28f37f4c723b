"""Tests for the memo and merchant classifiers on held-out data. Memos and merchants are synthetic."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.curate import curate_transactions
from tallyhouse.jobs.training import train_category_classifier
from tallyhouse.models.memo_classifier import MemoClassifier, build_labelled_examples
from tallyhouse.models.merchant_classifier import with_predicted_category
from tallyhouse.queries import etl, model_runs
from tallyhouse.queries.support import load_reference_sql
from tests.support.comparison import assert_same_rows, run_duckdb
from tests.support.rows import collect_by_key, delivery, feed, values

WORDS_BY_MCC = {
    "5411": ["Fruit", "milk"],
    "4121": ["TAXI", "cab"],
    "5812": ["lunch", "menu"],
    None: ["rent", "gym"],
}


@pytest.fixture(scope="module")
def memos() -> list[dict]:
    rng = Random(6)
    mccs = rng.choices(list(WORDS_BY_MCC), weights=[4, 1, 2, 6], k=400)
    rows = [
        delivery(
            "x", mcc=mcc, description=f"card {rng.choice(WORDS_BY_MCC[mcc])}\nthanks"
        )
        for mcc in mccs
    ]
    return [
        *rows,
        delivery("x"),
        delivery("x", description=""),
        delivery("x", description="… " * 5000 + "gym"),
    ]


def test_train_test_split_is_stratified_and_independent_of_row_order(spark, memos):
    assignments = values(
        build_labelled_examples(feed(spark, memos), "row_id"),
        "row_id",
        "label",
        "data_split",
    )
    reordered_df = build_labelled_examples(
        feed(spark, memos[::-1]).repartition(3), "row_id"
    )
    assert values(reordered_df, "row_id", "label", "data_split") == assignments

    test_counts = Counter(label for _, label, split in assignments if split == "test")
    for label, row_count in Counter(label for _, label, _ in assignments).items():
        assert test_counts[label] == pytest.approx(row_count / 5, abs=1)


def test_memo_classifier_learns_keywords_and_predicts_after_reload(spark, memos, store):
    results = collect_by_key(
        train_category_classifier(feed(spark, memos + memos[:9]), store), "row_id"
    )
    assert len(results) == len(memos)
    assert (
        {row.accuracy for row in results.values()}
        == {store.runs().first().metrics["accuracy"]}
        == {1.0}
    )

    texts = ["CARD taxi THANKS", "card " + "filler " * 3000 + "MILK thanks"]
    unseen_df = feed(spark, [delivery("x", description=text) for text in texts])
    predictions_df = store.load("category_classifier").predict(unseen_df, "row_id")
    assert [label for _, label in values(predictions_df, "row_id", "predicted")] == [
        "transport",
        "grocery",
    ]


def test_vocabulary_is_ranked_by_term_frequency_and_weighted_by_idf(spark):
    long_memo = " ".join(f"w{i:06d}" for i in range(100_000))
    texts = [
        "tea tea tea cake",
        "tea tea tea cake",
        "cake a",
        "CAKE",
        f"{long_memo} last last",
    ]
    feed_df = feed(spark, [delivery("x", description=text) for text in texts])
    classifier = MemoClassifier.fit(feed_df.withColumn("label", F.lit("other")))

    assert len(classifier.vocabulary) == 100
    assert classifier.vocabulary[:4] == ["tea", "cake", "last", "w000000"]
    assert classifier.idf[:3] == pytest.approx(
        [1 + math.log(6 / (1 + doc_freq)) for doc_freq in (2, 4, 1)]
    )


def test_memo_classifier_beats_majority_class_baseline_on_sample_data(spark, data_root):
    results_df = model_runs.train_category_classifier(spark, str(data_root / "sf0.01"))
    test_rows = results_df.where("data_split = 'test'").collect()
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    assert test_rows[0].accuracy == pytest.approx(accuracy)
    assert (
        accuracy
        > max(Counter(row.label for row in test_rows).values()) / len(test_rows) + 0.1
    )


def test_category_is_predicted_from_merchant_when_mcc_is_unknown(spark, tmp_path):
    mccs = {"Green Grocer": "5411", "Noodle Bar": "5812", "City Cabs": "4121"}
    labelled = [
        delivery(f"{name}{n}", amount=str(n), merchant=name, mcc=mccs[name])
        for name in mccs
        for n in range(20)
    ]
    names = ["GREEN GROCER!", "noodle bar", "City Cabs #77"]
    feed_df = feed(
        spark,
        [
            *labelled,
            *[delivery(name, merchant=name, mcc="9999") for name in names],
            delivery("none"),
        ],
    )

    curate_transactions(feed(spark, [delivery("earlier", "2024-12-31")]), str(tmp_path))
    curated = collect_by_key(
        curate_transactions(feed_df, str(tmp_path)).read(), "tx_id"
    )

    assert len(curated) == 64
    assert [curated[name].category for name in names] == [
        "Groceries",
        "Dining",
        "Transportation",
    ]
    assert curated["none"].rule_category == "Other" != curated["none"].category
    assert list(tmp_path.glob("*/tx_year=2025/tx_month=3/*.parquet"))


def test_frequent_merchant_outweighs_similar_names_and_misleading_amount(spark):
    """Each of 3000 merchants has 20 rows with an MCC and one unlabelled row whose amount suggests another category."""
    merchants_df = spark.range(63_000).selectExpr(
        "id", "id DIV 21 AS shop", "id % 21 = 0 AS is_open", "shop % 3 AS kind"
    )
    transactions_df = merchants_df.selectExpr(
        "string(id) AS tx_id",
        "concat('shop ', shop) AS normalized_merchant",
        "if(is_open, NULL, array('5411', '5812', '4121')[kind]) AS mcc",
        "pow(20, if(is_open OR id % 10 = 0, 2 - kind, kind)) AS amount",
        "array('Groceries', 'Dining', 'Transportation')[kind] AS truth",
    )
    assert (
        with_predicted_category(transactions_df).where("category = truth").count()
        == 63_000
    )


def test_merchant_classifier_distinguishes_amounts_of_same_magnitude(spark):
    transactions_df = spark.range(400).selectExpr(
        "string(id) AS tx_id",
        "concat('shop ', id) AS normalized_merchant",
        "if(id < 20, NULL, array('5411', '5812')[id % 2]) AS mcc",
        "if(id % 2 = 0, 15, 25) AS amount",
        "array('Groceries', 'Dining')[id % 2] AS truth",
    )
    assert (
        with_predicted_category(transactions_df).where("category = truth").count()
        == 400
    )


def test_every_tree_samples_frequent_memos_and_sample_size_is_bounded(spark):
    examples_df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 'taxi', 'milk') AS description"
    )
    examples_df = examples_df.withColumn(
        "label", F.expr("if(id % 2 = 0, 'transport', 'grocery')")
    )
    trees = MemoClassifier.fit(examples_df, forest_rows=200).forest.trees
    assert all(tree.numNodes == 3 for tree in trees)
    assert 120 < trees[0]._java_obj.rootNode().impurityStats().count() < 280


@pytest.mark.parametrize("code, category", [("5812", "Dining"), (None, "Other")])
def test_predicts_constant_category_with_fewer_than_two_classes(
    spark, tmp_path, code, category
):
    curated = curate_transactions(
        feed(spark, [delivery("a", mcc=code), delivery("b")]), str(tmp_path)
    )
    assert (
        values(curated.read(), "category", "transaction_count") == [(category, 2)] * 2
    )


def test_curated_sample_matches_reference_sql_and_frequent_merchant_categories(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    curated_df = etl.curate_transactions(spark, str(data_dir))
    assert_same_rows(
        curated_df.drop("category"),
        run_duckdb(load_reference_sql("curated_by_rules"), data_dir),
    )

    pdf = curated_df.toArrow().to_pandas()
    labels_by_merchant = (
        pdf[pdf.rule_category != "Other"].groupby("normalized_merchant").category
    )
    expected_categories = labels_by_merchant.first()[
        (labels_by_merchant.size() >= 20) & (labels_by_merchant.nunique() == 1)
    ]
    unlabelled_pdf = pdf[
        (pdf.rule_category == "Other")
        & pdf.normalized_merchant.isin(expected_categories.index)
    ]
    assert (
        unlabelled_pdf.category
        == unlabelled_pdf.normalized_merchant.map(expected_categories)
    ).mean() >= 0.9

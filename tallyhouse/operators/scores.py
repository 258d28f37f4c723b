"""Distributions of anomaly scores and forecast errors, and drift metrics for stored predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.categories import MODEL_LABELS
from tallyhouse.functions.dates import MICROS_PER_DAY
from tallyhouse.functions.stats import is_finite, coalesce_zero, population_std
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.plans.ranking import first_row


def score_summary(predictions: DataFrame) -> DataFrame:
    """Summarize finite scores per run day and overall (``all``), including the exact 95th percentile."""
    run_day = F.coalesce(
        F.col("prediction_timestamp").cast("date").cast("string"), F.lit("unknown")
    )
    scores = predictions.filter(is_finite("anomaly_score")).select(
        F.explode(F.array(run_day, F.lit("all"))).alias("run_day"),
        "anomaly_score",
        "is_anomaly",
    )
    return exact_quantiles(
        scores,
        ["run_day"],
        "anomaly_score",
        {"p95_score": 0.95},
        F.count("*").alias("score_count"),
        F.count_if("is_anomaly").alias("anomalies_detected"),
        (F.count_if("is_anomaly") / F.count("*")).alias("anomaly_ratio"),
        F.avg("anomaly_score").alias("mean_score"),
        population_std("anomaly_score").alias("std_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
    )


def prediction_drift(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute category accuracy, accuracy drift and data freshness for each run date.

    Predictions are deduplicated to the latest per transaction and run date, which limits each join key
    to one row per date.
    """
    dated_predictions = filter_not_null(
        predictions, "transaction_id", "prediction_timestamp"
    ).withColumn("run_date", F.to_date("prediction_timestamp"))
    latest = first_row(
        dated_predictions,
        ["run_date", "transaction_id"],
        [F.desc("prediction_timestamp"), F.desc("id")],
    )
    labels = transactions.select(
        F.col("tx_id").alias("transaction_id"),
        "tx_time",
        MODEL_LABELS.category().alias("label"),
    )
    age_micros = F.unix_micros(F.max("prediction_timestamp")) - F.unix_micros(
        F.max("tx_time")
    )
    preceding_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        latest.join(labels, "transaction_id", "left")
        .groupBy("run_date")
        .agg(
            F.count("*").alias("prediction_count"),
            F.count("label").alias("matched_count"),
            F.try_divide(
                F.count_if(F.col("predicted_category") == F.col("label")),
                F.count("label"),
            ).alias("accuracy"),
            age_micros.alias("age"),
        )
        .withColumn(
            "accuracy_drift",
            F.col("accuracy")
            - F.last("accuracy", ignorenulls=True).over(preceding_window),
        )
        .withColumn("data_age_hours", F.col("age") / (MICROS_PER_DAY // 24))
        .drop("age")
    )


def score_histogram(
    predictions: DataFrame, bins_overall: int = 50, bins_per_class: int = 30
) -> DataFrame:
    """Build histograms of finite scores for the ``all``, ``normal`` and ``anomaly`` groups."""
    is_anomaly = F.col("is_anomaly")
    groups = F.array(
        F.lit("all"), F.when(is_anomaly, "anomaly").when(~is_anomaly, "normal")
    )
    scores = predictions.select(F.explode(groups).alias("score_group"), "anomaly_score")
    bin_count = F.when(F.col("score_group") == "all", bins_overall).otherwise(
        bins_per_class
    )
    return histograms(scores, "score_group", "anomaly_score", bin_count, "score_count")


def histograms(
    df: DataFrame, group_col: str, value_col: str, bin_count: Column, count_col: str
) -> DataFrame:
    """Build an equal-width histogram of the finite values in each non-null group, including empty bins.

    Bins span each group's own range. A constant group gets a range of width 1 centered on its value.
    """
    values = df.select(group_col, value_col).filter(
        F.col(group_col).isNotNull() & is_finite(value_col)
    )
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0)
    ranges = values.groupBy(group_col).agg(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
        bin_count.alias("bins"),
    )

    low = F.col("low")
    bins = F.col("bins")
    bin_no = F.col("bin_no")
    range_width = F.col("high") - low
    bin_index = F.least(
        F.floor(F.try_divide(F.col(value_col) - low, range_width) * bins).cast("int"),
        bins - 1,
    )
    return (
        join_lookup(values, ranges, [group_col], value_col, "inner")
        .groupBy(*ranges.columns, bin_index.alias("bin_no"))
        .count()
        .groupBy(*ranges.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), bins - 1)))
        .select(
            group_col,
            "bin_no",
            (low + range_width * bin_no / bins).alias("bin_low"),
            (low + range_width * (bin_no + 1) / bins).alias("bin_high"),
            coalesce_zero(F.col("counts")[bin_no]).alias(count_col),
        )
    )

SELECT run_day, count(*) AS score_count, count(*) FILTER (is_anomaly) AS anomalies_detected,
       anomalies_detected / score_count AS anomaly_ratio, avg(anomaly_score) AS mean_score,
       stddev_pop(anomaly_score) AS std_score, min(anomaly_score) AS min_score, max(anomaly_score) AS max_score,
       quantile_cont(anomaly_score, 0.95) AS p95_score
FROM (
    SELECT *, unnest([coalesce(strftime(prediction_timestamp, '%Y-%m-%d'), 'unknown'), 'all']) AS run_day
    FROM stored_predictions
    WHERE isfinite(anomaly_score)
)
GROUP BY run_day

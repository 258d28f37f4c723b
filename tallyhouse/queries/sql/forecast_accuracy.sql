SELECT run_id, count(error) AS point_count, count(*) - count(error) AS skipped_count,
       100 * avg(abs(error) / greatest(abs(truth), 2.220446049250313e-16)) AS mape,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(truth) < max(truth) THEN 1 - avg(error * error) / var_pop(truth) END AS r2
FROM (
    SELECT run_id, CASE WHEN isfinite(actual) AND isfinite(predicted) THEN actual END AS truth,
           truth - predicted AS error
    FROM forecast_points
)
GROUP BY run_id

WITH parsed AS (
    SELECT file_path, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS report
    FROM evaluation_reports
)
SELECT file_path, report IS NOT NULL AS readable,
       try_cast(report ->> '$.anomaly_detection.anomalies_found' AS BIGINT) AS anomalies_found,
       try_cast(report ->> '$.anomaly_detection.total_records' AS BIGINT) AS total_records,
       try_cast(report ->> '$.anomaly_detection.anomaly_rate' AS DOUBLE) AS anomaly_rate,
       (anomaly_rate > 0.2) IS TRUE AS check_data_quality,
       CASE WHEN len(json_keys(report, '$.forecasting')) > 0 THEN coalesce((
           SELECT string_agg(key, ', ' ORDER BY key)
           FROM json_each(report, '$.forecasting')
           WHERE (value ->> '$.status') = 'success'
       ), '') END AS trained_models
FROM parsed

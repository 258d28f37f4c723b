SELECT source_file, typed_time::DATE AS tx_date, count(*) AS row_count,
       count(*) FILTER (landed_at > typed_time + INTERVAL 48 HOURS) AS late_rows
FROM ${typed_feed}
GROUP BY ALL

WITH sources AS (
    SELECT 'raw' AS source_name, tx_id, tx_time, amount, number, currency, mcc FROM ${typed_feed}
    UNION ALL
    SELECT 'warehouse', tx_id, tx_time::VARCHAR, amount::VARCHAR, amount::DOUBLE, currency, mcc FROM ledger
),
verdicts AS (
    UNPIVOT (
        SELECT source_name,
               tx_id IS NOT NULL AS tx_id_present,
               tx_time IS NOT NULL AS time_present,
               amount IS NOT NULL AS amount_present,
               if(amount IS NULL, NULL, (number BETWEEN -1000000 AND 1000000) IS TRUE) AS amount_range,
               if(amount IS NULL, NULL, (number BETWEEN 0 AND 100000) IS TRUE) AS amount_documented,
               currency IN ('USD', 'EUR', 'GBP') AS currency_known,
               regexp_full_match(mcc, '[0-9]{4}') AS mcc_format,
               regexp_matches(tx_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AS time_iso
        FROM sources
    ) ON COLUMNS(* EXCLUDE (source_name)) INTO NAME rule_name VALUE holds
),
rules AS (
    SELECT *
    FROM unnest(['raw', 'warehouse']) AS s(source_name),
         unnest(['tx_id_present', 'time_present', 'amount_present', 'amount_range', 'amount_documented',
                 'currency_known', 'mcc_format', 'time_iso']) AS r(rule_name)
    WHERE source_name = 'raw' OR rule_name != 'time_iso'
)
SELECT source_name, rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS unexpected,
       unexpected = 0 AS success,
       bool_and(success OR rule_name IN ('amount_documented', 'time_iso'))
           OVER (PARTITION BY source_name) AS suite_success
FROM rules LEFT JOIN verdicts USING (source_name, rule_name)
GROUP BY source_name, rule_name

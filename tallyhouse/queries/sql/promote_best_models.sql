WITH last_sweeps AS (
    SELECT * FROM ${judged_runs}
    WHERE account_id IS NOT NULL
    QUALIFY sweep_id = max(sweep_id) OVER (PARTITION BY account_id)
),
winners AS (
    SELECT account_id, model_family || '_production' AS model_name, run_id, true AS won
    FROM last_sweeps
    WHERE criterion IS NOT NULL AND model_family != 'arima'
    QUALIFY row_number() OVER (PARTITION BY account_id, model_family ORDER BY criterion, started_at, run_id) = 1
)
SELECT account_id, model_name,
       coalesce(version_no, max(version_no) OVER (PARTITION BY account_id, model_name) + 1, 1) AS version_no,
       if(won, 'Production', stage) AS stage, run_id, won IS TRUE AS promoted
FROM model_versions FULL JOIN winners USING (account_id, model_name, run_id)

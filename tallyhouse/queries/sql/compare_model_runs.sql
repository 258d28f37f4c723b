SELECT sweep_id, model_family, run_id, config, criterion,
       count(*) OVER rivals AS runs_tested, count(criterion) OVER rivals AS runs_usable
FROM ${judged_runs}
WINDOW rivals AS (PARTITION BY sweep_id, model_family)
QUALIFY runs_usable > 0 AND row_number() OVER (rivals ORDER BY criterion NULLS LAST, started_at, run_id) = 1

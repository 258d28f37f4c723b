SELECT file_path,
       nullif(regexp_extract(split_part(file_path, '/', -1), '^ml_evaluation_(\d{8})_\d{6}\.json$', 1), '')
           AS report_day,
       (report_day < '20250313') IS TRUE AS removed
FROM evaluation_reports

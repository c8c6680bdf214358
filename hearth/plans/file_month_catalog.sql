WITH cat AS (
  SELECT file_name, landed_at,
         CASE WHEN NOT starts_with(file_name, 'HOMESOLD_') THEN 'prefix'
              WHEN NOT ends_with(file_name, '.csv') THEN 'suffix'
              WHEN NOT regexp_matches(substr(file_name, 10, 6), '^[0-9]{4}(0[1-9]|1[0-2])$') THEN 'month'
         END AS reason
  FROM landing_files
), months AS (
  SELECT *, CASE WHEN reason IS NULL
                 THEN make_date(CAST(substr(file_name, 10, 4) AS INTEGER), CAST(substr(file_name, 14, 2) AS INTEGER), 1)
            END AS file_month
  FROM cat
)
SELECT file_name, landed_at, file_month, reason,
       coalesce(file_month = (SELECT max(file_month) FROM months), false) AS latest
FROM months

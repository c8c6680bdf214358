WITH cat AS (
  SELECT file_name, landed_at,
         CASE WHEN starts_with(file_name, 'HOMESOLD_') AND ends_with(file_name, '.csv')
                   AND regexp_matches(substr(file_name, 10, 6), '^[0-9]{4}(0[1-9]|1[0-2])$')
              THEN make_date(CAST(substr(file_name, 10, 4) AS INTEGER), CAST(substr(file_name, 14, 2) AS INTEGER), 1)
         END AS file_month
  FROM landing_files
)
SELECT file_name, landed_at, file_month,
       CASE WHEN file_month IS NULL THEN 'name' ELSE 'not newer' END AS reason
FROM cat
WHERE file_month IS NULL OR file_month <= DATE '2025-12-01'

month_rows AS (
  SELECT *,
         make_date(CAST(substr(source_file, 10, 4) AS INTEGER), CAST(substr(source_file, 14, 2) AS INTEGER), 1) AS file_month
  FROM closed_listings
  WHERE starts_with(source_file, 'HOMESOLD_') AND ends_with(source_file, '.csv')
    AND regexp_matches(substr(source_file, 10, 6), '^[0-9]{4}(0[1-9]|1[0-2])$')
),
test_month AS (SELECT max(file_month) AS m FROM month_rows)

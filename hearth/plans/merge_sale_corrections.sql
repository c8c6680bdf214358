-- uses: month_rows
WITH versions AS (
  SELECT DISTINCT r.ListingId, r.file_month, f.landed_at, r.source_file, r.file_row,
         CASE WHEN isnan(r.ClosePrice) THEN NULL ELSE r.ClosePrice END AS ClosePrice, r.CloseDate
  FROM month_rows r JOIN landing_files f ON f.file_name = r.source_file
  WHERE r.ListingId IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ListingId) AS versions,
         row_number() OVER (PARTITION BY ListingId ORDER BY file_month DESC, landed_at DESC, source_file DESC, file_row DESC) AS back,
         first_value(ClosePrice) OVER w AS first_price, first_value(CloseDate) OVER w AS first_date
  FROM versions
  WINDOW w AS (PARTITION BY ListingId ORDER BY file_month, landed_at, source_file, file_row)
)
SELECT ListingId, source_file, file_row, ClosePrice, CloseDate, versions, first_price,
       ClosePrice IS DISTINCT FROM first_price OR CloseDate IS DISTINCT FROM first_date AS revised
FROM ranked WHERE back = 1

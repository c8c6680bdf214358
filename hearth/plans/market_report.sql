-- uses: month_rows
WITH versions AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.ListingId ORDER BY r.file_month DESC, f.landed_at DESC, r.source_file DESC, r.file_row DESC) AS back
  FROM month_rows r JOIN landing_files f ON f.file_name = r.source_file
  WHERE r.ListingId IS NOT NULL
), sales AS (
  SELECT *, substr(PostalCode, 1, 3) AS zip, CAST(date_trunc('month', CloseDate) AS DATE) AS month
  FROM versions
  WHERE back = 1 AND PropertyType = 'Residential' AND PropertySubType = 'SingleFamilyResidence'
    AND ClosePrice > 0 AND NOT isnan(ClosePrice) AND CloseDate IS NOT NULL
    AND TRY_CAST(substr(PostalCode, 1, 3) AS DOUBLE) BETWEEN 900 AND 961
), counted AS (
  SELECT 'state' AS level, 'all' AS area, * FROM sales
  UNION ALL SELECT 'county', CountyOrParish, * FROM sales WHERE CountyOrParish IS NOT NULL
  UNION ALL SELECT 'zip', zip, * FROM sales
), report AS (
  SELECT level, area, month, count(*) AS sales, median(ClosePrice) AS median_price,
         median(ClosePrice / LivingArea) FILTER (LivingArea > 0 AND NOT isnan(LivingArea)) AS median_per_sqft,
         median(DaysOnMarket) FILTER (NOT isnan(DaysOnMarket)) AS median_days,
         median(ClosePrice / ListPrice) FILTER (ListPrice > 0 AND NOT isnan(ListPrice)) AS median_to_list
  FROM counted GROUP BY ALL
)
SELECT r.*, r.median_price / b.median_price - 1 AS year_change
FROM report r LEFT JOIN report b ON b.level = r.level AND b.area = r.area AND b.month + INTERVAL 12 MONTH = r.month

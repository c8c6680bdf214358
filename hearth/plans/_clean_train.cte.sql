tr_input AS (SELECT r.* FROM month_rows r, test_month t WHERE r.file_month < t.m),
tr_segment AS (
  SELECT * FROM tr_input WHERE PropertyType = 'Residential' AND PropertySubType = 'SingleFamilyResidence'
),
tr_bounds AS (
  SELECT quantile_cont(ClosePrice, 0.005) AS lo, quantile_cont(ClosePrice, 0.995) AS hi
  FROM tr_segment WHERE ClosePrice IS NOT NULL AND NOT isnan(ClosePrice)
),
tr_price AS (SELECT s.* FROM tr_segment s, tr_bounds b WHERE s.ClosePrice >= b.lo AND s.ClosePrice <= b.hi AND NOT isnan(s.ClosePrice)),
tr_area AS (SELECT * FROM tr_price WHERE LivingArea > 0 AND NOT isnan(LivingArea)),
tr_location AS (
  SELECT * FROM tr_area
  WHERE Latitude BETWEEN 32.5 AND 42 AND Longitude BETWEEN -124.5 AND -114
    AND NOT isnan(Latitude) AND NOT isnan(Longitude)
),
tr_plausible AS (
  SELECT * FROM tr_location
  WHERE BedroomsTotal > 0 AND NOT isnan(BedroomsTotal)
    AND BathroomsTotalInteger > 0 AND NOT isnan(BathroomsTotalInteger)
    AND LotSizeAcres > 0 AND NOT isnan(LotSizeAcres)
    AND LotSizeArea > 0 AND NOT isnan(LotSizeArea)
    AND LotSizeSquareFeet > 0 AND LotSizeSquareFeet <= 217800 AND NOT isnan(LotSizeSquareFeet)
    AND ParkingTotal >= 0 AND ParkingTotal <= 50 AND NOT isnan(ParkingTotal)
),
tr_dedupe AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ListingId ORDER BY file_month, source_file, file_row) AS rn
    FROM tr_plausible
  ) WHERE rn = 1
),
tr_clean AS (
  SELECT *, substr(PostalCode, 1, 3) AS ZIP_prefix, ln(ClosePrice) AS log_ClosePrice
  FROM tr_dedupe
  WHERE TRY_CAST(substr(PostalCode, 1, 3) AS DOUBLE) BETWEEN 900 AND 961 
)

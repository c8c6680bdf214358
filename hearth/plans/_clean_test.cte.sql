te_input AS (SELECT r.* FROM month_rows r, test_month t WHERE r.file_month = t.m),
te_segment AS (
  SELECT * FROM te_input WHERE PropertyType = 'Residential' AND PropertySubType = 'SingleFamilyResidence'
),
te_bounds AS (
  SELECT quantile_cont(ClosePrice, 0.005) AS lo, quantile_cont(ClosePrice, 0.995) AS hi
  FROM te_segment WHERE ClosePrice IS NOT NULL AND NOT isnan(ClosePrice)
),
te_price AS (SELECT s.* FROM te_segment s, te_bounds b WHERE s.ClosePrice >= b.lo AND s.ClosePrice <= b.hi AND NOT isnan(s.ClosePrice)),
te_area AS (SELECT * FROM te_price WHERE LivingArea > 0 AND NOT isnan(LivingArea)),
te_location AS (
  SELECT * FROM te_area
  WHERE Latitude BETWEEN 32.5 AND 42 AND Longitude BETWEEN -124.5 AND -114
    AND NOT isnan(Latitude) AND NOT isnan(Longitude)
),
te_plausible AS (
  SELECT * FROM te_location
  WHERE BedroomsTotal > 0 AND NOT isnan(BedroomsTotal)
    AND BathroomsTotalInteger > 0 AND NOT isnan(BathroomsTotalInteger)
    AND LotSizeAcres > 0 AND NOT isnan(LotSizeAcres)
    AND LotSizeArea > 0 AND NOT isnan(LotSizeArea)
    AND LotSizeSquareFeet > 0 AND LotSizeSquareFeet <= 217800 AND NOT isnan(LotSizeSquareFeet)
    AND ParkingTotal >= 0 AND ParkingTotal <= 50 AND NOT isnan(ParkingTotal)
),
te_dedupe AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ListingId ORDER BY file_month, source_file, file_row) AS rn
    FROM te_plausible
  ) WHERE rn = 1
),
te_clean AS (
  SELECT *, substr(PostalCode, 1, 3) AS ZIP_prefix, ln(ClosePrice) AS log_ClosePrice
  FROM te_dedupe
  WHERE TRY_CAST(substr(PostalCode, 1, 3) AS DOUBLE) BETWEEN 900 AND 961 AND substr(PostalCode, 1, 3) <> '929'
)

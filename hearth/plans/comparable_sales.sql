-- uses: month_rows, clean_train, clean_test
WITH pairs AS (
  SELECT s.source_file, s.file_row, c.source_file AS comp_source_file, c.file_row AS comp_file_row,
         c.ClosePrice AS comp_price, c.ClosePrice / c.LivingArea AS price_per_sqft,
         least(greatest(pow(sin(radians(c.Latitude - s.Latitude) / 2), 2)
               + cos(radians(s.Latitude)) * cos(radians(c.Latitude)) * pow(sin(radians(c.Longitude - s.Longitude) / 2), 2), 0.0), 1.0) AS a
  FROM te_clean s, tr_clean c
  WHERE (s.ListingId = c.ListingId) IS NOT TRUE
), ranked AS (
  SELECT *, 2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km,
         row_number() OVER (PARTITION BY source_file, file_row ORDER BY a, comp_source_file, comp_file_row) AS rank
  FROM pairs
)
SELECT source_file, file_row, CAST(rank AS INTEGER) AS rank, comp_source_file, comp_file_row, comp_price, distance_km, price_per_sqft
FROM ranked WHERE rank <= 5

WITH pts(plat, plon) AS (
  VALUES (34.0100, -118.4960), (37.8199, -122.4786), (32.7157, -117.1611), (36.6002, -121.8947), (40.8021, -124.1637)
), rows AS (
  SELECT DISTINCT source_file, file_row,
         CASE WHEN isnan(Latitude) THEN NULL ELSE Latitude END AS lat,
         CASE WHEN isnan(Longitude) THEN NULL ELSE Longitude END AS lon
  FROM closed_listings
), d AS (
  SELECT source_file, file_row, lat, lon,
         least(greatest(pow(sin(radians(plat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(plat)) * pow(sin(radians(plon - lon) / 2), 2), 0.0), 1.0) AS a
  FROM rows, pts
)
SELECT source_file, file_row,
       CASE WHEN any_value(lat) IS NULL OR any_value(lon) IS NULL THEN NULL
            ELSE min(2 * 6371 * atan2(sqrt(a), sqrt(1 - a))) END AS dist_to_coast_km
FROM d GROUP BY source_file, file_row

-- uses: month_rows, clean_train
SELECT 'Latitude' AS column, CASE WHEN isnan(Latitude) THEN NULL ELSE Latitude END AS value, count(*) AS n
FROM tr_area WHERE Latitude IS NULL OR isnan(Latitude) OR Latitude < 32.5 OR Latitude > 42
GROUP BY 1, 2
UNION ALL
SELECT 'Longitude', CASE WHEN isnan(Longitude) THEN NULL ELSE Longitude END, count(*)
FROM tr_area WHERE Longitude IS NULL OR isnan(Longitude) OR Longitude < -124.5 OR Longitude > -114
GROUP BY 1, 2

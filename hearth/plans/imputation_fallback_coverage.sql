-- uses: month_rows, clean_train
WITH long AS (
  SELECT ZIP_prefix, 'MainLevelBedrooms' AS "column", MainLevelBedrooms AS value FROM tr_clean
  UNION ALL SELECT ZIP_prefix, 'AssociationFee', AssociationFee FROM tr_clean
  UNION ALL SELECT ZIP_prefix, 'Stories', Stories FROM tr_clean
  UNION ALL SELECT ZIP_prefix, 'GarageSpaces', GarageSpaces FROM tr_clean
  UNION ALL SELECT ZIP_prefix, 'YearBuilt', YearBuilt FROM tr_clean
), per_zip AS (
  SELECT "column", ZIP_prefix,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS m,
         count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS v
  FROM long GROUP BY 1, 2
)
SELECT "column", sum(m) AS missing, sum(CASE WHEN v = 0 THEN m ELSE 0 END) AS no_group_value,
       CASE WHEN sum(m) = 0 THEN 0.0 ELSE 100.0 * sum(CASE WHEN v = 0 THEN m ELSE 0 END) / sum(m) END AS pct
FROM per_zip GROUP BY "column"

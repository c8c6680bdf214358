-- uses: month_rows, clean_train
WITH n AS (SELECT count(*) AS rows FROM tr_clean),
num AS (
  SELECT 'MainLevelBedrooms' AS "column", count(*) FILTER (WHERE NOT isnan(MainLevelBedrooms)) AS non_null FROM tr_clean
  UNION ALL SELECT 'AssociationFee', count(*) FILTER (WHERE NOT isnan(AssociationFee)) FROM tr_clean
  UNION ALL SELECT 'Stories', count(*) FILTER (WHERE NOT isnan(Stories)) FROM tr_clean
  UNION ALL SELECT 'GarageSpaces', count(*) FILTER (WHERE NOT isnan(GarageSpaces)) FROM tr_clean
  UNION ALL SELECT 'YearBuilt', count(*) FILTER (WHERE NOT isnan(YearBuilt)) FROM tr_clean
),
cat AS (
  SELECT 'AssociationFeeFrequency' AS "column", count(AssociationFeeFrequency) AS non_null, count(DISTINCT AssociationFeeFrequency) AS "distinct" FROM tr_clean
  UNION ALL SELECT 'Flooring', count(Flooring), count(DISTINCT Flooring) FROM tr_clean
  UNION ALL SELECT 'HighSchoolDistrict', count(HighSchoolDistrict), count(DISTINCT HighSchoolDistrict) FROM tr_clean
  UNION ALL SELECT 'MLSAreaMajor', count(MLSAreaMajor), count(DISTINCT MLSAreaMajor) FROM tr_clean
  UNION ALL SELECT 'AttachedGarageYN', count(AttachedGarageYN), count(DISTINCT AttachedGarageYN) FROM tr_clean
  UNION ALL SELECT 'ViewYN', count(ViewYN), count(DISTINCT ViewYN) FROM tr_clean
  UNION ALL SELECT 'PoolPrivateYN', count(PoolPrivateYN), count(DISTINCT PoolPrivateYN) FROM tr_clean
  UNION ALL SELECT 'NewConstructionYN', count(NewConstructionYN), count(DISTINCT NewConstructionYN) FROM tr_clean
  UNION ALL SELECT 'Levels', count(Levels), count(DISTINCT Levels) FROM tr_clean
  UNION ALL SELECT 'FireplaceYN', count(FireplaceYN), count(DISTINCT FireplaceYN) FROM tr_clean
  UNION ALL SELECT 'City', count(City), count(DISTINCT City) FROM tr_clean
)
SELECT "column", 'numeric' AS kind, non_null, round_even(100.0 * (n.rows - non_null) / n.rows, 2) AS missing_pct,
       CAST(NULL AS BIGINT) AS "distinct"
FROM num, n
UNION ALL
SELECT "column", 'categorical', non_null, round_even(100.0 * (n.rows - non_null) / n.rows, 2), "distinct" FROM cat, n

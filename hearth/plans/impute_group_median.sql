-- uses: month_rows, clean_train
WITH long AS (
  SELECT ZIP_prefix, "column", value FROM (
    UNPIVOT (SELECT ZIP_prefix, MainLevelBedrooms, AssociationFee, Stories, GarageSpaces, YearBuilt FROM tr_clean)
    ON MainLevelBedrooms, AssociationFee, Stories, GarageSpaces, YearBuilt INTO NAME "column" VALUE value
  ) WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT "column", ZIP_prefix, quantile_cont(value, 0.5) AS median, count(*) AS n FROM long GROUP BY 1, 2
UNION ALL
SELECT "column", NULL, quantile_cont(value, 0.5), count(*) FROM long GROUP BY 1

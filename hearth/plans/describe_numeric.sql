-- uses: month_rows, clean_train
WITH long AS (
  SELECT "column", value FROM (
    UNPIVOT (SELECT ClosePrice, log_ClosePrice, LivingArea, LotSizeSquareFeet, AssociationFee, MainLevelBedrooms,
                    Stories, GarageSpaces, CAST(YearBuilt AS DOUBLE) AS YearBuilt, Latitude FROM tr_clean)
    ON COLUMNS(*) INTO NAME "column" VALUE value
  ) WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY "column"

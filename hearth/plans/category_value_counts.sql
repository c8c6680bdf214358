-- uses: month_rows, clean_train
WITH t AS (
  SELECT ZIP_prefix, Levels, Flooring, HighSchoolDistrict, AssociationFeeFrequency,
         strftime(CloseDate, '%Y-%m') AS CloseMonth FROM tr_clean
)
SELECT 'ZIP_prefix' AS column, ZIP_prefix AS value, count(*) AS n FROM t GROUP BY 2
UNION ALL SELECT 'Levels', Levels, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'Flooring', Flooring, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'HighSchoolDistrict', HighSchoolDistrict, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'AssociationFeeFrequency', AssociationFeeFrequency, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'CloseMonth', CloseMonth, count(*) FROM t GROUP BY 2

-- uses: month_rows, clean_train
WITH cells AS (
  FROM (
    SELECT ClosePrice AS price, LivingArea, BedroomsTotal::DOUBLE AS BedroomsTotal, BathroomsTotalInteger::DOUBLE AS BathroomsTotalInteger,
      LotSizeAcres, LotSizeArea, LotSizeSquareFeet, YearBuilt::DOUBLE AS YearBuilt, ParkingTotal::DOUBLE AS ParkingTotal,
      GarageSpaces::DOUBLE AS GarageSpaces, Stories::DOUBLE AS Stories, AssociationFee, Latitude, Longitude, MainLevelBedrooms::DOUBLE AS MainLevelBedrooms
    FROM tr_dedupe
  )
  UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (price))))
),
found AS (SELECT name, round_even(corr(v, price), 3) AS r FROM cells WHERE NOT isnan(v) GROUP BY name)
SELECT name AS "column", r, row_number() OVER (ORDER BY r DESC NULLS LAST, name)::INT AS rank FROM found

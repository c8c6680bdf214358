-- uses: month_rows, clean_train
SELECT measure, value FROM (UNPIVOT (
  SELECT min(BedroomsTotal) AS BedroomsTotal_min, max(BedroomsTotal) AS BedroomsTotal_max,
         min(BathroomsTotalInteger) AS BathroomsTotalInteger_min, max(BathroomsTotalInteger) AS BathroomsTotalInteger_max,
         min(LotSizeAcres) AS LotSizeAcres_min, max(LotSizeAcres) AS LotSizeAcres_max,
         min(LotSizeArea) AS LotSizeArea_min, max(LotSizeArea) AS LotSizeArea_max,
         min(LotSizeSquareFeet) AS LotSizeSquareFeet_min, max(LotSizeSquareFeet) AS LotSizeSquareFeet_max,
         min(ParkingTotal) AS ParkingTotal_min, max(ParkingTotal) AS ParkingTotal_max,
         min(GarageSpaces) AS GarageSpaces_min, max(GarageSpaces) AS GarageSpaces_max,
         CAST(count(*) FILTER (WHERE GarageSpaces > 100) AS DOUBLE) AS garage_over_100,
         CAST(count(*) FILTER (WHERE GarageSpaces IS NULL) AS DOUBLE) AS garage_missing,
         CAST(count(*) FILTER (WHERE ClosePrice IS NULL) AS DOUBLE) AS price_missing,
         CAST(count(*) FILTER (WHERE ClosePrice <= 0) AS DOUBLE) AS price_nonpositive
  FROM tr_clean
) ON COLUMNS(*) INTO NAME measure VALUE value)

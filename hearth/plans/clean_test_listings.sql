-- uses: month_rows, clean_test
SELECT source_file, file_row, file_month, ListingId, ClosePrice, log_ClosePrice, CloseDate, LivingArea,
       Latitude, Longitude, GarageSpaces, PostalCode, ZIP_prefix, HighSchoolDistrict, City
FROM te_clean

"""Constants of the home-sales job: column names, thresholds and fixed lists.

Everything schema- or market-specific lives here; the operators take these
values as arguments.
"""

from __future__ import annotations

import datetime as dt

# Monthly export files: 'HOMESOLD_' + YYYYMM + anything + '.csv'.
MONTH_FILE_PREFIX = "HOMESOLD_"
MONTH_FILE_SUFFIX = ".csv"
# Month held when the target table is empty: only later months are ingested.
DEFAULT_HELD_MONTH = dt.date(2025, 12, 1)

# Row order that defines "first" in source order.
SOURCE_ORDER = ["file_month", "source_file", "file_row"]
ROW_KEY = ["source_file", "file_row"]

# Cleaning rules, in the order they run.
SEGMENT = {"PropertyType": "Residential", "PropertySubType": "SingleFamilyResidence"}
PRICE_COL = "ClosePrice"
PRICE_TRIM = (0.005, 0.995)
LEAKAGE_COLS = ["ListPrice", "OriginalListPrice", "DaysOnMarket"]
AREA_COL = "LivingArea"
LAT_RANGE = (32.5, 42.0)
LON_RANGE = (-124.5, -114.0)
# Plausibility rules: column -> (lower, lower inclusive, upper, upper inclusive).
PLAUSIBLE_RULES = {
    "BedroomsTotal": (0.0, False, None, False),
    "BathroomsTotalInteger": (0.0, False, None, False),
    "LotSizeAcres": (0.0, False, None, False),
    "LotSizeArea": (0.0, False, None, False),
    "LotSizeSquareFeet": (0.0, False, 217800.0, True),
    "ParkingTotal": (0.0, True, 50.0, True),
}
DEDUPE_KEY = "ListingId"
SPARSE_MAX_PCT = 80.0
POSTAL_COL = "PostalCode"
ZIP_COL = "ZIP_prefix"
ZIP_RANGE = (900, 961)
TEST_ZIP_EXCLUDE = ["929"]

# Columns that identify people, offices, addresses or contract dates; never features.
IDENTIFIER_COLS = [
    "ListAgentFirstName", "ListAgentLastName", "ListAgentFullName", "ListAgentEmail", "ListAgentAOR",
    "ListOfficeName", "CoListOfficeName", "CoListAgentFirstName", "CoListAgentLastName",
    "BuyerOfficeName", "BuyerOfficeAOR", "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName",
    "BuyerAgentAOR", "UnparsedAddress", "SubdivisionName", "StreetNumberNumeric",
    "ContractStatusChangeDate", "PurchaseContractDate", "ListingContractDate",
]

# Gap filling: numeric columns take group medians, category and flag columns group modes.
MEDIAN_COLS = ["MainLevelBedrooms", "AssociationFee", "Stories", "GarageSpaces", "YearBuilt"]
MODE_COLS = [
    "AssociationFeeFrequency", "Flooring", "HighSchoolDistrict", "MLSAreaMajor", "AttachedGarageYN",
    "ViewYN", "PoolPrivateYN", "NewConstructionYN", "Levels", "FireplaceYN", "City",
]
TARGET_MEAN_COLS = ["HighSchoolDistrict", "Flooring"]
SCALE_COLS = ["LivingArea", "LotSizeSquareFeet", "AssociationFee"]
# Levels recoding: the first of these found as a case-sensitive substring wins.
LEVEL_TOKENS = ["ThreeOrMore", "Two", "One", "MultiSplit"]
ONE_HOT_SOURCES = ["Levels_final", "AssociationFeeFrequency", "Stories_label", ZIP_COL]
REFERENCE_YEAR = 2026
# Coastal landmarks (lat, lon), degrees: Santa Monica, Golden Gate, San Diego, Monterey, Eureka.
COAST_POINTS = [
    (34.0100, -118.4960),
    (37.8199, -122.4786),
    (32.7157, -117.1611),
    (36.6002, -121.8947),
    (40.8021, -124.1637),
]
SERVING_BASELINE_ZIP = "900"

# Model inputs: 26 fixed features, then one indicator per non-baseline ZIP prefix.
FIXED_FEATURES = [
    "ParkingTotal", "BathroomsTotalInteger", "BedroomsTotal", "MainLevelBedrooms", "GarageSpaces",
    "Latitude", "Longitude", "ViewYN", "PoolPrivateYN", "AttachedGarageYN", "FireplaceYN",
    "NewConstructionYN", "LivingArea_std", "LotSizeSquareFeet_std", "AssociationFee_std",
    "Flooring_target_mean", "HighSchoolDistrict_target_mean", "Age", "dist_to_coast_km",
    "Levels_final_One", "Levels_final_Two", "Levels_final_ThreeOrMore",
    "AssociationFeeFrequency_Monthly", "AssociationFeeFrequency_Quarterly",
    "AssociationFeeFrequency_SemiAnnually", "Stories_2_0",
]
# How the names of the features that are level indicators begin.
INDICATOR_PREFIXES = ("Levels_final_", "AssociationFeeFrequency_", "Stories_")
FLAG_COLS = ["ViewYN", "PoolPrivateYN", "AttachedGarageYN", "FireplaceYN", "NewConstructionYN"]
LABEL_COL = "log_ClosePrice"
SEED = 222

# Price bands of the actual sale price, right-closed; the last is open.
BAND_EDGES = [0.0, 500_000.0, 1_000_000.0, 2_000_000.0, 5_000_000.0]
BAND_LABELS = ["< $500k", "$500k–1M", "$1M–2M", "$2M–5M", "> $5M"]
# Blend of log predictions: weights per model.
BLEND_WEIGHTS = {"boost_leaf": 0.8, "boost_depth": 0.1, "forest": 0.1}
BLEND_MODELS = ["forest", "boost_depth", "boost_leaf"]
SERVING_MODEL = "boost_leaf"

# Profiling column sets.
CORRELATION_COLS = [
    "ClosePrice", "LivingArea", "BedroomsTotal", "BathroomsTotalInteger", "LotSizeAcres", "LotSizeArea",
    "LotSizeSquareFeet", "YearBuilt", "ParkingTotal", "GarageSpaces", "Stories", "AssociationFee",
    "Latitude", "Longitude", "MainLevelBedrooms",
]
RANK_TEST_COLS = [
    "CountyOrParish", "Levels", "NewConstructionYN", "PoolPrivateYN", "ViewYN", "FireplaceYN",
    "AttachedGarageYN", "AssociationFeeFrequency", "Stories", "Flooring", "HighSchoolDistrict",
    "MLSAreaMajor", "City",
]
RANK_TEST_MIN_GROUP = 10
DESCRIBE_NUMERIC_COLS = [
    "ClosePrice", "log_ClosePrice", "LivingArea", "LotSizeSquareFeet", "AssociationFee",
    "MainLevelBedrooms", "Stories", "GarageSpaces", "YearBuilt", "Latitude",
]
DESCRIBE_TEXT_COLS = ["AssociationFeeFrequency", "Flooring", "HighSchoolDistrict", "MLSAreaMajor", "Levels", "City"]
VALUE_COUNT_COLS = ["ZIP_prefix", "Levels", "Flooring", "HighSchoolDistrict", "AssociationFeeFrequency"]
PLAUSIBLE_REPORT_COLS = [
    "BedroomsTotal", "BathroomsTotalInteger", "LotSizeAcres", "LotSizeArea", "LotSizeSquareFeet",
    "ParkingTotal", "GarageSpaces",
]
HISTOGRAM_BINS = 60
DENSITY_POINTS = 200
COMPARE_BINS = 50

# Valuation request form: default for a missing input and the allowed range, ends included.
REQUEST_DEFAULTS = {
    "LivingArea": 2000.0,
    "BedroomsTotal": 3,
    "BathroomsTotalInteger": 2.0,
    "LotSizeSquareFeet": 7000.0,
    "Age": 50,
    "GarageSpaces": 2,
    "AssociationFee": 0.0,
    "NewConstructionYN": False,
    "PoolPrivateYN": False,
    "ViewYN": False,
    "FireplaceYN": False,
    "HighSchoolDistrict": "Not specified",
    "Flooring": "Not specified",
    "ZIP_prefix": "Not specified",
}
REQUEST_BOUNDS = {
    "LivingArea": (500.0, 15000.0),
    "BedroomsTotal": (1, 10),
    "BathroomsTotalInteger": (1.0, 10.0),
    "LotSizeSquareFeet": (1000.0, 1_000_000.0),
    "Age": (0, 250),
    "GarageSpaces": (0, 10),
    "AssociationFee": (0.0, 10000.0),
}
REQUEST_STEPS = {"BathroomsTotalInteger": 0.5}
REQUEST_LEVEL_COLS = ["HighSchoolDistrict", "Flooring", "ZIP_prefix"]
NOT_SPECIFIED = "Not specified"

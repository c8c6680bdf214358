-- uses: holdout
SELECT run_id, ListingId, actual_price, blend_equal_log, blend_weighted_log,
       exp(blend_equal_log) - 1 AS blend_equal, exp(blend_weighted_log) - 1 AS blend_weighted
FROM blends

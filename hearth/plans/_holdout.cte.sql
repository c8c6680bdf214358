hp AS (SELECT DISTINCT * FROM holdout_predictions WHERE predicted_log IS NOT NULL AND NOT isnan(predicted_log)),
scored AS (
  SELECT ListingId, model, run_id, actual_price AS a, exp(predicted_log) - 1 AS d, ln(1 + actual_price) AS a_log, predicted_log
  FROM hp WHERE actual_price > 0
),
blends AS (
  SELECT run_id, ListingId, max(actual_price) AS actual_price,
         (avg(predicted_log) FILTER (WHERE model = 'forest') + avg(predicted_log) FILTER (WHERE model = 'boost_depth')
          + avg(predicted_log) FILTER (WHERE model = 'boost_leaf')) / 3.0 AS blend_equal_log,
         0.8 * avg(predicted_log) FILTER (WHERE model = 'boost_leaf') + 0.1 * avg(predicted_log) FILTER (WHERE model = 'boost_depth')
          + 0.1 * avg(predicted_log) FILTER (WHERE model = 'forest') AS blend_weighted_log
  FROM hp GROUP BY run_id, ListingId
  HAVING count(*) FILTER (WHERE model = 'forest') > 0 AND count(*) FILTER (WHERE model = 'boost_depth') > 0
     AND count(*) FILTER (WHERE model = 'boost_leaf') > 0
)

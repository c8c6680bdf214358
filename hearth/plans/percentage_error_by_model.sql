-- uses: holdout
WITH per AS (
  SELECT model, ListingId, 100 * abs(max(actual_price) - (exp(avg(predicted_log)) - 1)) / max(actual_price) AS ape
  FROM hp WHERE actual_price > 0 GROUP BY model, ListingId
)
SELECT model, ListingId, ape, CAST(row_number() OVER (PARTITION BY model ORDER BY ape DESC, ListingId) AS INTEGER) AS rank
FROM per

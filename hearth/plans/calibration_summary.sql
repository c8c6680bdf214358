-- uses: holdout
SELECT model, count(*) AS n, avg(a) AS mean_actual, quantile_cont(a, 0.5) AS median_actual,
       avg(d) AS mean_predicted, quantile_cont(d, 0.5) AS median_predicted, avg(d) / avg(a) AS ratio_of_means
FROM scored GROUP BY model

SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       max(x) AS max_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99
FROM (SELECT order_amount AS x FROM customer_orders)

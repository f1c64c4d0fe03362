WITH stats AS (
    SELECT count(revenue) AS n, avg(revenue) AS mean, stddev_samp(revenue) AS std,
           min(revenue) AS min_value, max(revenue) AS max_value,
           quantile_cont(revenue, 0.25) AS p25, quantile_cont(revenue, 0.5) AS p50,
           quantile_cont(revenue, 0.75) AS p75, quantile_cont(revenue, 0.9) AS p90,
           quantile_cont(revenue, 0.95) AS p95, quantile_cont(revenue, 0.99) AS p99
    FROM crm_customers
), placed AS (
    SELECT if(min_value < max_value, revenue - mean, NULL) AS deviation,
           if(revenue > round(p75, 8), revenue, NULL) AS high,
           if(revenue < round(p25, 8), revenue, NULL) AS low
    FROM crm_customers, stats
), shape AS (
    SELECT avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 AS skewness,
           avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3 AS kurtosis,
           abs(skewness) > 1 AS skewed, kurtosis > 3 AS heavy_tailed,
           avg(high) AS high_mean, median(high) AS high_median,
           avg(low) AS low_mean, median(low) AS low_median
    FROM placed
)
SELECT * FROM stats, shape

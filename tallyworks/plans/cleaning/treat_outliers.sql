WITH stats AS (
    SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3,
           quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high,
           avg(revenue) AS mean, nullif(stddev_pop(revenue), 0) AS std
    FROM crm_customers
)
SELECT customer_id, age, revenue,
       abs(revenue - mean) / std AS revenue_zscore,
       (revenue NOT BETWEEN low AND high) IS TRUE AS is_outlier_iqr,
       CASE WHEN revenue < low THEN low WHEN revenue > high THEN high ELSE revenue END
           AS revenue_capped,
       (is_outlier_iqr OR (round(revenue_zscore, 10) > 3) IS TRUE)::INT AS is_outlier
FROM crm_customers, stats
WHERE age IS NULL OR age BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)

WITH judged AS (
    SELECT customer_type, lifetime_value AS y, round(revenue * 100) AS cents,
           quantile_cont(cents, 0.25) OVER peers AS q1, quantile_cont(cents, 0.75) OVER peers AS q3,
           if(cents BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), revenue, NULL) AS x
    FROM crm_customers
    WHERE customer_type IS NOT NULL AND revenue IS NOT NULL AND lifetime_value IS NOT NULL
    WINDOW peers AS (PARTITION BY customer_type)
)
SELECT customer_type, count(x) AS points, count(*) - count(x) AS outliers,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM judged
GROUP BY customer_type

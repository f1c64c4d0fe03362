WITH cells AS (
    UNPIVOT (SELECT revenue, age::DOUBLE AS age FROM crm_customers)
    ON revenue, age INTO NAME column_name VALUE value
), bounded AS (
    SELECT *, quantile_cont(value, 0.25) OVER whole AS q1,
           quantile_cont(value, 0.75) OVER whole AS q3,
           round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high
    FROM cells
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, 'IQR' AS method, action, min(low) AS lower_bound, min(high) AS upper_bound,
       count(*) FILTER (value NOT BETWEEN low AND high) AS affected_rows
FROM (VALUES ('revenue', 'cap'), ('age', 'remove')) actions(column_name, action)
LEFT JOIN bounded USING (column_name)
GROUP BY ALL

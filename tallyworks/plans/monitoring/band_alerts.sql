WITH figures AS (
    UNPIVOT (SELECT DISTINCT * FROM daily_reports)
    ON daily_revenue, transaction_count::DOUBLE, signup_rate::DOUBLE INTO NAME metric VALUE value
), bands(metric, low, high) AS (
    VALUES ('daily_revenue', 5000, 50000),
           ('transaction_count', 100, 10000),
           ('signup_rate', 10, 500)
)
SELECT outlet_id, date, metric, value, low::DOUBLE AS threshold, 'BELOW_MIN' AS direction,
       'HIGH' AS severity
FROM figures JOIN bands USING (metric) WHERE value < low
UNION ALL
SELECT outlet_id, date, metric, value, high, 'ABOVE_MAX', 'MEDIUM'
FROM figures JOIN bands USING (metric) WHERE value > high

WITH watched AS (
    SELECT * FROM (SELECT DISTINCT * FROM daily_reports)
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY date DESC) <= 30
), baselines AS (
    SELECT outlet_id, avg(daily_revenue) AS mean, stddev_samp(daily_revenue) AS std
    FROM watched GROUP BY outlet_id HAVING count(DISTINCT daily_revenue) > 1
)
SELECT outlet_id, date AS anomaly_date, 'daily_revenue' AS metric, daily_revenue AS value,
       mean - 2 * std AS expected_low, mean + 2 * std AS expected_high,
       abs(daily_revenue - mean) / std AS z_score,
       if(round(z_score, 10) > 3, 'CRITICAL', 'HIGH') AS severity, 'OPEN' AS status
FROM watched JOIN baselines USING (outlet_id)
WHERE round(z_score, 10) > 2

SELECT outlet_id, date, transaction_count,
       avg(transaction_count) OVER outlet AS baseline_mean,
       stddev_samp(transaction_count) OVER outlet AS baseline_std,
       abs(transaction_count - baseline_mean) / nullif(baseline_std, 0) AS z_score,
       if(round(z_score, 10) > 3, 'CRITICAL', 'HIGH') AS severity
FROM (SELECT DISTINCT * FROM daily_reports)
WINDOW outlet AS (PARTITION BY outlet_id)
QUALIFY round(z_score, 10) > 2

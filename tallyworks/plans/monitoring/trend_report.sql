WITH smoothed AS (
    SELECT outlet_id, daily_revenue,
           sum(round(daily_revenue * 100)) OVER recent / count(daily_revenue) OVER recent AS cents,
           row_number() OVER (PARTITION BY outlet_id ORDER BY date) AS number,
           count(*) OVER (PARTITION BY outlet_id) AS reports
    FROM (SELECT DISTINCT * FROM daily_reports)
    WINDOW recent AS (PARTITION BY outlet_id ORDER BY date ROWS 29 PRECEDING)
)
SELECT outlet_id, reports,
       max(cents) FILTER (number = greatest(reports - 29, 1)) / 100 AS first_ma30,
       max(cents) FILTER (number = reports) / 100 AS last_ma30,
       if(last_ma30 > first_ma30, 'up', 'down') AS direction,
       100 * (last_ma30 - first_ma30) / nullif(first_ma30, 0) AS change_pct,
       stddev_samp(daily_revenue) AS volatility,
       coalesce(fsum(daily_revenue), 0) AS total_revenue
FROM smoothed
GROUP BY outlet_id, reports

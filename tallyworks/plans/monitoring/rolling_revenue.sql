SELECT outlet_id, date, daily_revenue,
       avg(daily_revenue) OVER week AS revenue_ma7,
       avg(daily_revenue) OVER (reports ROWS 29 PRECEDING) AS revenue_ma30,
       if(count(daily_revenue) OVER week = 7, revenue_ma7, NULL) AS revenue_ma7_full,
       if(daily_revenue IS NULL, NULL, sum(daily_revenue::DECIMAL(18, 2)) OVER reports)::DOUBLE
           AS cumulative_revenue
FROM (SELECT DISTINCT * FROM daily_reports)
WINDOW reports AS (PARTITION BY outlet_id ORDER BY date),
       week AS (PARTITION BY outlet_id ORDER BY date ROWS 6 PRECEDING)

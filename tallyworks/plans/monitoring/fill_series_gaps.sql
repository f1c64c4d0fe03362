WITH calendar AS (
    SELECT outlet_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_reports GROUP BY outlet_id
), neighbours AS (
    SELECT outlet_id, date, sent IS NOT NULL AS reported,
           max(date) FILTER (daily_revenue IS NOT NULL) OVER past AS day_before,
           min(date) FILTER (daily_revenue IS NOT NULL) OVER future AS day_after,
           last_value(daily_revenue IGNORE NULLS) OVER past AS earlier,
           last_value(daily_revenue IGNORE NULLS) OVER future AS later,
           coalesce(last_value(transaction_count IGNORE NULLS) OVER past,
                    last_value(transaction_count IGNORE NULLS) OVER future) AS transaction_count
    FROM calendar
    LEFT JOIN (SELECT DISTINCT *, true AS sent FROM daily_reports) USING (outlet_id, date)
    WINDOW past AS (PARTITION BY outlet_id ORDER BY date),
           future AS (PARTITION BY outlet_id ORDER BY date DESC)
)
SELECT outlet_id, date, reported,
       earlier + coalesce(
           (later - earlier) * (date - day_before) / nullif(day_after - day_before, 0), 0)
           AS daily_revenue,
       transaction_count
FROM neighbours

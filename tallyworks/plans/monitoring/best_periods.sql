WITH calendar AS (
    SELECT outlet_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_reports GROUP BY outlet_id
), periods AS (
    SELECT outlet_id, grain,
           if(grain = 'week', date + (7 - isodow(date))::INT, last_day(date)) AS period_end,
           coalesce(sum(daily_revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
    FROM calendar LEFT JOIN (SELECT DISTINCT * FROM daily_reports) USING (outlet_id, date),
         (VALUES ('week'), ('month')) grains(grain)
    GROUP BY 1, 2, 3
)
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY outlet_id, grain ORDER BY revenue DESC, period_end) = 1

WITH sold AS (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, category, order_id,
           quantity * item.unit_price::DECIMAL(18, 2) AS amount
    FROM order_items item JOIN products USING (product_id) JOIN customer_orders USING (order_id),
         (VALUES ('month'), ('quarter')) grains(grain)
    WHERE quantity > 0 AND order_date IS NOT NULL
), periods AS (
    SELECT grain, unnest(generate_series(min(period_start), max(period_start),
                                         to_months(if(grain = 'month', 1, 3))))::DATE AS period_start
    FROM sold GROUP BY grain
), totals AS (
    SELECT p.grain, p.period_start, c.category, count(DISTINCT order_id) AS orders,
           coalesce(sum(amount), 0) AS exact
    FROM periods p CROSS JOIN (SELECT DISTINCT category FROM sold) c
    LEFT JOIN sold s ON s.grain = p.grain AND s.period_start = p.period_start
                    AND s.category IS NOT DISTINCT FROM c.category
    GROUP BY ALL
)
SELECT grain, period_start, category, orders, exact::DOUBLE AS revenue,
       100 * exact::DOUBLE / nullif(sum(exact) OVER (PARTITION BY grain, period_start), 0)
           AS share_pct,
       rank() OVER (PARTITION BY grain, period_start ORDER BY exact DESC)::INT AS revenue_rank,
       100 * (exact - lag(exact) OVER line)::DOUBLE / nullif(abs(lag(exact) OVER line), 0)
           AS change_pct
FROM totals
WINDOW line AS (PARTITION BY grain, category ORDER BY period_start)

WITH weekly AS (
    SELECT date_trunc('week', transaction_date)::DATE + 6 AS period_end, amount FROM payments
), calendar AS (
    SELECT unnest(generate_series(min(period_end), max(period_end), INTERVAL 7 DAY))::DATE
               AS period_end
    FROM weekly
), totals AS (
    SELECT period_end, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total,
           count(amount) AS count, avg(amount) AS mean
    FROM calendar LEFT JOIN weekly USING (period_end)
    GROUP BY period_end
)
SELECT *, 100 * (total / nullif(lag(total) OVER (ORDER BY period_end), 0) - 1) AS change_pct
FROM totals

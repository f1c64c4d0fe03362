WITH stages(stage, all_stored, all_summarized) AS (
    VALUES ('built', false, false), ('appended', true, false), ('refreshed', true, true)
), held AS (
    SELECT *, max(order_date) OVER (PARTITION BY stage) AS today
    FROM stages, customer_orders WHERE all_stored OR order_date < DATE '2025-01-01'
), shown(stage, object_name, units, amount) AS (
    SELECT stage, 'vw_active_customers', 1, order_amount::DECIMAL(28, 2)
    FROM held JOIN crm_customers USING (customer_id)
    WHERE deleted_at IS NULL AND order_date >= today - 30
    UNION ALL
    SELECT stage, 'vw_product_performance', quantity, quantity * item.unit_price::DECIMAL(18, 2)
    FROM held JOIN order_items item USING (order_id) JOIN products USING (product_id)
    WHERE quantity > 0
    UNION ALL
    SELECT stage, 'agg_daily_metrics', 1, order_amount::DECIMAL(28, 2)
    FROM held WHERE all_summarized OR order_date < DATE '2025-01-01'
    UNION ALL
    SELECT stage, unnest(['vw_active_customers', 'vw_product_performance', 'agg_daily_metrics']), 0, 0
    FROM stages
)
SELECT stage, object_name, sum(units)::BIGINT AS total_count,
       sum(amount)::DECIMAL(28, 2) AS total_value
FROM shown GROUP BY ALL

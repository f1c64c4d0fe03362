WITH pairs(left_table, right_table, key_name) AS (
    VALUES ('crm_customers', 'customer_orders', 'customer_id'),
           ('customer_orders', 'order_items', 'order_id'),
           ('payments', 'customer_orders', 'customer_id')
), keys(name, key_name, key, n) AS (
    SELECT 'crm_customers', 'customer_id', customer_id, count(*) FROM crm_customers GROUP BY 3
    UNION ALL
    SELECT 'customer_orders', 'customer_id', customer_id, count(*) FROM customer_orders GROUP BY 3
    UNION ALL SELECT 'payments', 'customer_id', customer_id, count(*) FROM payments GROUP BY 3
    UNION ALL
    SELECT 'customer_orders', 'order_id', order_id, count(*) FROM customer_orders GROUP BY 3
    UNION ALL SELECT 'order_items', 'order_id', order_id, count(*) FROM order_items GROUP BY 3
), l AS (
    SELECT left_table, key, n FROM pairs JOIN keys USING (key_name) WHERE name = left_table
), r AS (
    SELECT left_table, key, n FROM pairs JOIN keys USING (key_name) WHERE name = right_table
)
SELECT left_table, right_table,
       coalesce(sum(l.n), 0)::BIGINT AS left_rows,
       coalesce(sum(r.n), 0)::BIGINT AS right_rows,
       count(l.key) AS left_keys,
       count(r.key) AS right_keys,
       coalesce(sum(l.n * r.n), 0)::BIGINT AS inner_rows,
       coalesce(sum(l.n) FILTER (r.n IS NULL), 0)::BIGINT AS unmatched_left,
       coalesce(sum(r.n) FILTER (l.n IS NULL), 0)::BIGINT AS unmatched_right,
       inner_rows + unmatched_left AS left_join_rows,
       left_join_rows + unmatched_right AS full_join_rows,
       coalesce(max(l.n * r.n), 0) AS max_rows_per_key,
       left_join_rows / nullif(left_rows, 0) AS fan_out
FROM pairs LEFT JOIN (l FULL JOIN r USING (left_table, key)) USING (left_table)
GROUP BY left_table, right_table

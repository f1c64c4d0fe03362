WITH sizes(table_name, n, different, negatives, amount_column) AS (
    SELECT 'payments', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM payments)),
           count(*) FILTER (amount < 0), 'amount'
    FROM payments
    UNION ALL
    SELECT 'intake_records', count(*),
           (SELECT count(*)
            FROM (SELECT DISTINCT * EXCLUDE (customer_id, row_no) FROM intake_records)), 0, NULL
    FROM intake_records
    UNION ALL
    SELECT 'pick_logs', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM pick_logs)), 0, NULL
    FROM pick_logs
    UNION ALL
    SELECT 'customer_orders', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM customer_orders)),
           count(*) FILTER (order_amount < 0), 'order_amount'
    FROM customer_orders
), filled AS (
    UNPIVOT (
        SELECT 'payments' AS table_name, count(COLUMNS(*)) FROM payments
        UNION ALL BY NAME
        SELECT 'intake_records' AS table_name, count(COLUMNS(*)) FROM intake_records
        UNION ALL BY NAME
        SELECT 'pick_logs' AS table_name, count(COLUMNS(*)) FROM pick_logs
        UNION ALL BY NAME
        SELECT 'customer_orders' AS table_name, count(COLUMNS(*)) FROM customer_orders
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE present
), findings(table_name, issue, column_name, severity, affected_rows) AS (
    SELECT table_name, 'High nulls', column_name, 'HIGH', n - present
    FROM filled JOIN sizes USING (table_name) WHERE 100 * (n - present) > 30 * n
    UNION ALL
    SELECT table_name, 'High duplicates', 'Full row', 'HIGH', n - different
    FROM sizes WHERE 100 * (n - different) > 5 * n
    UNION ALL
    SELECT table_name, 'Invalid range', amount_column, 'MEDIUM', negatives
    FROM sizes WHERE negatives > 0
)
SELECT findings.*, 100 * affected_rows / n AS affected_pct
FROM findings JOIN sizes USING (table_name)

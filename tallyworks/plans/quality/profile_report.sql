WITH layout AS (
    SELECT 'intake_records' AS table_name, * FROM (DESCRIBE intake_records)
    UNION ALL SELECT 'crm_customers', * FROM (DESCRIBE crm_customers)
), cells AS (
    SELECT 'intake_records' AS table_name, true AS is_cell, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM intake_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_customers', true, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, is_cell, value,
           CASE WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
                 AND column_name NOT IN ('row_no', 'customer_id')
                THEN try_cast(value AS DOUBLE) END AS number
    FROM layout LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name,
       count(is_cell) AS row_count,
       row_count - count(value) AS null_count,
       coalesce(100 * null_count / nullif(row_count, 0), 0) AS null_pct,
       if(count(number) > 0, count(DISTINCT number), count(DISTINCT value)) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       median(number) AS median_value, stddev_samp(number) AS std_value
FROM typed
GROUP BY table_name, column_name

WITH feed AS (
    SELECT if(COLUMNS(*) IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, COLUMNS(*))
    FROM order_feed
), facts AS (
    SELECT count(*) AS n,
           count(amount) - count(*) FILTER (
               regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(amount AS DOUBLE))) AS not_numbers,
           concat_ws(', ', if(count(source_file) = 0, 'source_file', NULL),
                           if(count(customer_id) = 0, 'customer_id', NULL),
                           if(count(order_id) = 0, 'order_id', NULL),
                           if(count(amount) = 0, 'amount', NULL),
                           if(count(date) = 0, 'date', NULL),
                           if(count(segment) = 0, 'segment', NULL)) AS empty
    FROM feed
), absent AS (
    SELECT name FROM unnest(['customer_id', 'order_id', 'amount', 'date', 'segment']) required(name)
    WHERE name NOT IN (SELECT column_name FROM (DESCRIBE order_feed))
)
SELECT 'required_columns' AS "check", count(*) = 0 AS passed,
       'missing: ' || string_agg(name, ', ') AS detail
FROM absent
UNION ALL SELECT 'numeric_amounts', not_numbers = 0, 'not numbers: ' || not_numbers FROM facts
UNION ALL SELECT 'enough_rows', n >= 100, 'rows: ' || n FROM facts
UNION ALL SELECT 'no_empty_columns', empty = '', 'empty: ' || nullif(empty, '') FROM facts

WITH cells AS (
    SELECT *, regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM (SELECT * EXCLUDE (row_no, customer_id, age, price, status_date) FROM intake_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (value <> stripped) AS rows_stripped,
       count(DISTINCT value) AS distinct_before,
       count(DISTINCT stripped) AS distinct_after
FROM cells
GROUP BY column_name

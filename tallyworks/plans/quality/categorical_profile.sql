WITH counts AS (
    SELECT column_name, value, count(*) AS occurrences
    FROM (SELECT * EXCLUDE (row_no, customer_id, age, price, status_date) FROM intake_records)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (whole ORDER BY occurrences DESC, value)::INT AS position,
       value, occurrences,
       count(*) OVER whole AS distinct_count,
       ((SELECT count(*) FROM intake_records) - sum(occurrences) OVER whole)::BIGINT AS null_count
FROM counts
WINDOW whole AS (PARTITION BY column_name)
QUALIFY position <= 5

WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM intake_records)
    ON COLUMNS(*) INTO NAME column_name VALUE present
), size AS (
    SELECT count(*) AS row_count FROM intake_records
)
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, row_count,
       row_count - present AS null_count,
       coalesce(100 * null_count / nullif(row_count, 0), 0) AS null_pct
FROM filled JOIN (DESCRIBE intake_records) USING (column_name), size

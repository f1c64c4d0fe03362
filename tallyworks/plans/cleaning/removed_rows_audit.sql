SELECT * EXCLUDE (present)
FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS present FROM intake_records)
QUALIFY row_number() OVER (
    PARTITION BY customer_id, transaction_date ORDER BY present DESC, row_no) > 1

WITH judged AS (
    SELECT 19 - present AS gaps,
           row_number() OVER (
               PARTITION BY customer_id, transaction_date ORDER BY present DESC, row_no) = 1 AS kept
    FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS present FROM intake_records)
)
SELECT count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (NOT kept) AS rows_removed,
       coalesce(100 * avg((NOT kept)::INT), 0) AS removed_pct,
       19 AS columns_before,
       19 AS columns_after,
       coalesce(sum(gaps), 0)::BIGINT AS null_cells_before,
       coalesce(sum(gaps) FILTER (kept), 0)::BIGINT AS null_cells_after
FROM judged

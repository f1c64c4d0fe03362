WITH amounts AS (
    SELECT round(coalesce(amount, 0) * 100)::BIGINT AS cents
    FROM payments
    WHERE transaction_date::DATE BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
      AND customer_type IN ('SMB', 'Startup')
      AND coalesce(amount, 0) BETWEEN 0 AND 5000
), bins AS (
    SELECT min(cents) AS low, max(cents) - low AS span,
           unnest(range(CASE WHEN span > 0 THEN 30 WHEN span = 0 THEN 1 ELSE 0 END)) AS i
    FROM amounts
)
SELECT (i + 1)::INT AS bin_no,
       (low + i * span / 30) / 100 AS lower_edge,
       (low + (i + 1) * span / 30) / 100 AS upper_edge,
       count(cents) AS count
FROM bins
LEFT JOIN amounts ON 30 * (cents - low) >= i * span
                 AND (30 * (cents - low) < (i + 1) * span OR i = 29 OR span = 0)
GROUP BY ALL

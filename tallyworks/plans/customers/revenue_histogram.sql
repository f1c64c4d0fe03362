WITH amounts AS (
    SELECT round(revenue * 100)::BIGINT AS cents FROM crm_customers
), bins AS (
    SELECT min(cents) AS low, max(cents) - low AS span,
           unnest(range(CASE WHEN span > 0 THEN 50 WHEN span = 0 THEN 1 ELSE 0 END)) AS i
    FROM amounts
)
SELECT (i + 1)::INT AS bin_no,
       (low + i * span / 50) / 100 AS lower_edge,
       (low + (i + 1) * span / 50) / 100 AS upper_edge,
       count(cents) AS customers
FROM bins
LEFT JOIN amounts ON 50 * (cents - low) >= i * span
                 AND (50 * (cents - low) < (i + 1) * span OR i = 49 OR span = 0)
GROUP BY ALL

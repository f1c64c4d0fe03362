WITH typed AS (
    SELECT row_no, customer_id,
           list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS present,
           try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS day,
           try_cast(regexp_extract(translate(amount, '$,', ''),
               '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS number,
           lower(regexp_replace(customer_segment, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
               AS label
    FROM intake_records
), purchases AS (
    SELECT day, label, CASE WHEN isfinite(number) THEN number END AS given
    FROM typed
    WHERE customer_id IS NOT NULL AND year(day) > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY present DESC, row_no) = 1
), complete AS (
    SELECT *, coalesce(given, median(given) OVER ()) AS value FROM purchases
), bounds AS (
    SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high
    FROM complete
)
SELECT CASE WHEN label IN ('b2b', 'b 2 b', 'b2 b', 'business-to-business') THEN 'B2B'
            WHEN label IN ('sme', 'smb', 'small medium enterprise') THEN 'SMB'
            WHEN label = 'enterprise' THEN 'Enterprise'
            ELSE coalesce(label, 'UNKNOWN') END AS segment,
       date_trunc('month', day)::DATE AS month,
       count(*) AS records,
       fsum(CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END) AS revenue,
       count(value) - count(given) AS filled,
       count(*) FILTER (value NOT BETWEEN low AND high) AS capped
FROM complete, bounds
GROUP BY ALL

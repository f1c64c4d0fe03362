WITH typed AS (
    SELECT source_file,
           nullif(regexp_replace(COLUMNS(['customer_id', 'order_id', 'segment']),
                                 '^(NA|N/A|NULL|null|NaN)$', ''), ''),
           CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(amount AS DOUBLE))
                THEN try_cast(amount AS DOUBLE) END AS amount
    FROM order_feed
)
SELECT source_file, customer_id, order_id, amount, segment,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN amount IS NULL THEN 'bad_amount'
            WHEN amount <= 0 THEN 'not_positive' ELSE 'clean' END AS outcome
FROM typed

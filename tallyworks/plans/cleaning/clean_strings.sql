WITH stripped AS (
    SELECT row_no,
           regexp_replace(
               COLUMNS(['customer_name', 'product_category', 'customer_segment', 'city', 'notes']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM intake_records
)
SELECT row_no,
       regexp_replace(lower(customer_name), '[^a-zA-Z0-9 ]', '', 'g') AS customer_name,
       lower(product_category) AS product_category,
       CASE WHEN lower(customer_segment) IN ('b2b', 'b 2 b', 'b2 b', 'business-to-business')
                THEN 'B2B'
            WHEN lower(customer_segment) IN ('sme', 'smb', 'small medium enterprise') THEN 'SMB'
            WHEN lower(customer_segment) = 'enterprise' THEN 'Enterprise'
            ELSE lower(customer_segment) END AS customer_segment,
       regexp_replace(city, '[^a-zA-Z0-9 ]', '', 'g') AS city,
       notes
FROM stripped

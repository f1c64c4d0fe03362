WITH missing(word) AS (VALUES (''), ('NA'), ('N/A'), ('NULL'), ('null'), ('NaN'))
SELECT segment,
       fsum(try_cast(amount AS DOUBLE)) AS revenue,
       count(*) FILTER (order_id NOT IN (FROM missing)) AS orders
FROM order_feed
WHERE customer_id NOT IN (FROM missing)
  AND segment NOT IN (FROM missing)
  AND regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(try_cast(amount AS DOUBLE))
  AND try_cast(amount AS DOUBLE) > 0
GROUP BY segment

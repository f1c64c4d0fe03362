WITH runs AS (
    SELECT DISTINCT * FROM pick_logs
), filled AS (
    SELECT order_id, station,
           coalesce(pick_duration_seconds, median(pick_duration_seconds) OVER ()) AS seconds,
           coalesce(item_count, median(item_count) OVER ()) AS item_count
    FROM runs
), fractions AS (
    SELECT *, if(seconds < 1, 1, seconds) AS duration,
           (12000 * item_count)::BIGINT AS numerator, (2 * duration)::BIGINT AS denominator,
           floor(numerator / denominator)::BIGINT AS whole,
           2 * (numerator - whole * denominator) AS twice_rest
    FROM filled
)
SELECT order_id, station, duration AS pick_duration_seconds, item_count,
       (whole + (twice_rest > denominator OR twice_rest = denominator AND whole % 2 <> 0)::INT)
           / 100 AS items_per_minute
FROM fractions

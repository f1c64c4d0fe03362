SELECT 'item_count' AS column_name, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       median(x) AS median_value, stddev_samp(x) AS std_value
FROM (SELECT item_count::DOUBLE AS x FROM pick_logs)
UNION ALL
SELECT 'pick_duration_seconds', min(x), max(x), avg(x), median(x), stddev_samp(x)
FROM (SELECT pick_duration_seconds::DOUBLE AS x FROM pick_logs)

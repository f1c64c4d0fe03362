SELECT *, count(*) AS copies
FROM pick_logs
GROUP BY ALL
HAVING count(*) > 1

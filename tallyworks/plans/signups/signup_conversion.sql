SELECT created_at::DATE AS signup_date, count(*) AS signups,
       count(email_verified_at) AS email_verified, count(first_purchase_at) AS first_purchase,
       round(1000 * count(first_purchase_at) / count(*)) / 10 AS conversion_pct
FROM signups
WHERE created_at >= (SELECT max(created_at) - INTERVAL 90 DAY FROM signups)
GROUP BY 1

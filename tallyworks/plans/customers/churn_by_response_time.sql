WITH waited AS (
    SELECT churn, 1 + (first_response_hours >= 2)::INT + (first_response_hours > 4)::INT
                    + (first_response_hours > 24)::INT AS bucket_no
    FROM crm_customers
), buckets AS (
    SELECT bucket_no, bucket, count(churn) AS customers, count(*) FILTER (churn = 1) AS churned,
           100 * avg(churn) AS churn_pct
    FROM (VALUES (1, 'under_2h'), (2, '2_to_4h'), (3, '4_to_24h'), (4, 'over_24h'))
        labels(bucket_no, bucket)
    LEFT JOIN waited USING (bucket_no)
    GROUP BY ALL
)
SELECT *, churn_pct / (SELECT nullif(churn_pct, 0) FROM buckets WHERE bucket_no = 1) AS risk_ratio
FROM buckets

WITH dated AS (
    SELECT isodow(transaction_date) AS weekday, hour(transaction_date)::INT AS hour, transaction_id,
           amount::DECIMAL(18, 2) AS amount
    FROM payments WHERE transaction_date IS NOT NULL
), grid AS (
    SELECT unnest(range(1, 8)) AS weekday, hour FROM (SELECT DISTINCT hour FROM dated)
), cells AS (
    SELECT weekday, hour, count(transaction_id) AS transactions,
           coalesce(sum(amount), 0)::DOUBLE AS revenue, avg(amount) AS avg_amount,
           row_number() OVER (ORDER BY transactions DESC, weekday, hour)::INT AS by_count,
           row_number() OVER (ORDER BY revenue DESC, weekday, hour)::INT AS by_revenue
    FROM grid LEFT JOIN dated USING (weekday, hour)
    GROUP BY weekday, hour
)
SELECT dayname(DATE '2023-12-31' + weekday::INT) AS day_of_week, hour, transactions, revenue,
       avg_amount,
       if(by_count <= 3, by_count, NULL) AS peak_by_count,
       if(by_revenue <= 3, by_revenue, NULL) AS peak_by_revenue
FROM cells

WITH dated AS (
    SELECT hour(transaction_date)::INT AS hour, isodow(transaction_date) AS weekday,
           coalesce(amount, 0)::DECIMAL(18, 2) AS amount
    FROM payments WHERE transaction_date IS NOT NULL
)
SELECT hour,
       sum(if(weekday = 1, amount, 0))::DOUBLE AS monday,
       sum(if(weekday = 2, amount, 0))::DOUBLE AS tuesday,
       sum(if(weekday = 3, amount, 0))::DOUBLE AS wednesday,
       sum(if(weekday = 4, amount, 0))::DOUBLE AS thursday,
       sum(if(weekday = 5, amount, 0))::DOUBLE AS friday,
       sum(if(weekday = 6, amount, 0))::DOUBLE AS saturday,
       sum(if(weekday = 7, amount, 0))::DOUBLE AS sunday
FROM dated
GROUP BY hour

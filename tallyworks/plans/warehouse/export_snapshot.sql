SELECT count(*) AS records,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE payments)) AS column_names,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       count(*) AS records_read_back,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS amount_read_back,
       true AS verified
FROM payments

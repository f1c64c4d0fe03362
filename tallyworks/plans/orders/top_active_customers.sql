WITH recent AS (
    SELECT * FROM customer_orders QUALIFY order_date >= max(order_date) OVER () - 30
), active AS (
    SELECT customer_id, customer_name, customer_type AS segment,
           coalesce(sum(order_amount::DECIMAL(18, 2)), 0) AS spent
    FROM crm_customers LEFT JOIN recent USING (customer_id)
    WHERE deleted_at IS NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY spent DESC, customer_id)::INT AS position,
       customer_id, customer_name, segment, spent::DOUBLE AS revenue_30d,
       count(*) OVER peers AS segment_customers,
       sum(spent) OVER peers::DOUBLE AS segment_revenue,
       avg(spent) OVER peers AS segment_avg_revenue
FROM active
WINDOW peers AS (PARTITION BY segment)
QUALIFY position <= 20

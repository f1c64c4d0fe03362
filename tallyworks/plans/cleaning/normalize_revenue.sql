SELECT customer_id, revenue,
       (revenue - min(revenue) OVER ()) / nullif(max(revenue) OVER () - min(revenue) OVER (), 0)
           AS revenue_normalized,
       (revenue - avg(revenue) OVER ()) / (SELECT nullif(stddev_pop(revenue), 0) FROM crm_customers)
           AS revenue_zscore,
       CASE WHEN revenue IS NOT NULL
            THEN row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id)
       END AS revenue_rank
FROM crm_customers

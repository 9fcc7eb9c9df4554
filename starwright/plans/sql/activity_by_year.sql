SELECT y.year, x.activity_type, CAST(count(x.activity_cust_id) AS BIGINT) AS cantidad
FROM dw_fact_customer_activity x, dw_dim_time y
WHERE x.date_id = y.date_id
GROUP BY y.year, x.activity_type

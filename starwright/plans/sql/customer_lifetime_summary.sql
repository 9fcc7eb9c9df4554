SELECT c.document_number, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(f.price) AS DECIMAL(28,2)) AS total_spend,
       min(t.date) AS first_date, max(t.date) AS last_date, count(*) >= 2 AS repeat_buyer
FROM dw_fact_sales f
JOIN dw_dim_customer c ON f.customer_id = c.customer_id
JOIN dw_dim_time t ON f.date_id = t.date_id
GROUP BY c.document_number

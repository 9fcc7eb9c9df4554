SELECT t.year, t.month, CAST(sum(f.price) AS DECIMAL(28,2)) AS total_sales
FROM dw_fact_sales f JOIN dw_dim_time t ON f.date_id = t.date_id
GROUP BY t.year, t.month
ORDER BY t.year NULLS LAST, t.month NULLS LAST

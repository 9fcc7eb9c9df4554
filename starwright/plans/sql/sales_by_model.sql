SELECT c.company, c.model, CAST(sum(f.price) AS DECIMAL(28,2)) AS total_sales
FROM dw_fact_sales f JOIN dw_dim_car c ON f.car_id = c.car_id
GROUP BY c.company, c.model
ORDER BY total_sales DESC NULLS FIRST, c.company NULLS LAST, c.model NULLS LAST

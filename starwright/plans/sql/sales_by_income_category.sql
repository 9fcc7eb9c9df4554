SELECT c.income_category, CAST(count(f.sale_id) AS INTEGER) AS sales
FROM dw_fact_sales f JOIN dw_dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.income_category
ORDER BY sales DESC NULLS FIRST, c.income_category NULLS LAST

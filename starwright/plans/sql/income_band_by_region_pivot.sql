SELECT d.dealer_region,
       CAST(count(*) FILTER (WHERE c.income_category = 'Low') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE c.income_category = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE c.income_category = 'High') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE c.income_category = 'Very High') AS BIGINT) AS very_high,
       CAST(count(*) FILTER (WHERE c.income_category = 'Top') AS BIGINT) AS top,
       CAST(count(*) FILTER (WHERE c.income_category IS NULL OR c.income_category NOT IN ('Low', 'Medium', 'High', 'Very High', 'Top')) AS BIGINT) AS no_band,
       CAST(count(*) AS BIGINT) AS total
FROM dw_fact_sales f
JOIN dw_dim_customer c ON f.customer_id = c.customer_id
JOIN dw_dim_dealer d ON f.dealer_no = d.dealer_no
GROUP BY d.dealer_region

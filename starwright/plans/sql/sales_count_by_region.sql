SELECT d.dealer_region, CAST(count(f.customer_id) AS BIGINT) AS count_sales
FROM dw_fact_sales f JOIN dw_dim_dealer d ON f.dealer_no = d.dealer_no
GROUP BY d.dealer_region
ORDER BY count_sales DESC NULLS FIRST, d.dealer_region NULLS LAST

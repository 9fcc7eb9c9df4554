SELECT x.dealer_region, y.gender, CAST(count(x.customer_id) AS BIGINT) AS "count"
FROM dw_fact_dealers x, dw_dim_customer y
WHERE x.customer_id = y.customer_id
GROUP BY x.dealer_region, y.gender
ORDER BY x.dealer_region NULLS LAST, y.gender NULLS LAST

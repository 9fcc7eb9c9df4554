SELECT x.dealer_region, y.gender, CAST(count(DISTINCT y.document_number) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS purchases
FROM dw_fact_dealers x JOIN dw_dim_customer y ON x.customer_id = y.customer_id
GROUP BY x.dealer_region, y.gender
ORDER BY x.dealer_region NULLS LAST, y.gender NULLS LAST

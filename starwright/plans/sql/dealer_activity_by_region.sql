SELECT CAST(count(*) AS BIGINT) AS cantidad, x.dealer_region
FROM dw_fact_dealers x
GROUP BY x.dealer_region

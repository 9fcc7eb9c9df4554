SELECT dealer_region, CAST(count(DISTINCT dealer_name) AS BIGINT) AS dealers, CAST(count(*) AS BIGINT) AS sales
FROM dw_fact_dealers GROUP BY dealer_region

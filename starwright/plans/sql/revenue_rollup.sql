WITH j AS (
  SELECT d.dealer_region, c.company, t.year, f.price
  FROM dw_fact_sales f
  JOIN dw_dim_dealer d ON f.dealer_no = d.dealer_no
  JOIN dw_dim_car c ON f.car_id = c.car_id
  JOIN dw_dim_time t ON f.date_id = t.date_id
)
SELECT 0 AS level, dealer_region, company, year, CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales
FROM j GROUP BY dealer_region, company, year
UNION ALL
SELECT 1, dealer_region, company, CAST(NULL AS INTEGER), CAST(sum(price) AS DECIMAL(28,2)), CAST(count(*) AS BIGINT)
FROM j GROUP BY dealer_region, company
UNION ALL
SELECT 2, dealer_region, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(sum(price) AS DECIMAL(28,2)), CAST(count(*) AS BIGINT)
FROM j GROUP BY dealer_region
UNION ALL
SELECT 3, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(sum(price) AS DECIMAL(28,2)), CAST(count(*) AS BIGINT)
FROM j

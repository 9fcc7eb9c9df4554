WITH p AS (
  SELECT c.company, f.price FROM dw_fact_sales f JOIN dw_dim_car c ON f.car_id = c.car_id
), r AS (
  SELECT company, price,
         row_number() OVER (PARTITION BY company ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY company) AS n
  FROM p
)
SELECT company, CAST(max(n) AS BIGINT) AS n, min(price) AS min_price,
       min(CASE WHEN rn >= CAST(ceil(n * 0.5) AS BIGINT) THEN price END) AS median_price,
       min(CASE WHEN rn >= (n * 9 + 9) // 10 THEN price END) AS p90_price,
       max(price) AS max_price
FROM r GROUP BY company

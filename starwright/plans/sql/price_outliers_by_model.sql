WITH p AS (
  SELECT f.sale_id, c.company, c.model, f.price
  FROM dw_fact_sales f JOIN dw_dim_car c ON f.car_id = c.car_id
), r AS (
  SELECT company, model, price,
         row_number() OVER (PARTITION BY company, model ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY company, model) AS n
  FROM p
), q AS (
  SELECT company, model,
         min(CASE WHEN rn >= (n + 3) // 4 THEN price END) AS q1,
         min(CASE WHEN rn >= (3 * n + 3) // 4 THEN price END) AS q3
  FROM r GROUP BY company, model
)
SELECT p.sale_id, p.company, p.model, p.price, q.q1, q.q3
FROM p JOIN q ON p.company IS NOT DISTINCT FROM q.company AND p.model IS NOT DISTINCT FROM q.model
WHERE p.price < q.q1 - 3 * (q.q3 - q.q1) OR p.price > q.q3 + 3 * (q.q3 - q.q1)

WITH m AS (
  SELECT c.company, t.year, t.month, sum(f.price) AS revenue, t.year * 12 + t.month - 1 AS idx
  FROM dw_fact_sales f
  JOIN dw_dim_car c ON f.car_id = c.car_id
  JOIN dw_dim_time t ON f.date_id = t.date_id
  WHERE t.year IS NOT NULL AND t.month IS NOT NULL
  GROUP BY c.company, t.year, t.month
)
SELECT a.company, a.year, a.month, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST((SELECT sum(b.revenue) FROM m b
             WHERE b.company IS NOT DISTINCT FROM a.company AND b.idx BETWEEN a.idx - 2 AND a.idx) AS DECIMAL(28,2)) AS revenue_3m
FROM m a

WITH g AS (
  SELECT t.year, d.dealer_region, sum(f.price) AS revenue
  FROM dw_fact_sales f
  JOIN dw_dim_dealer d ON f.dealer_no = d.dealer_no
  JOIN dw_dim_time t ON f.date_id = t.date_id
  WHERE t.year IS NOT NULL
  GROUP BY t.year, d.dealer_region
), y AS (SELECT year, sum(revenue) AS total FROM g GROUP BY year)
SELECT g.year, g.dealer_region, CAST(g.revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN y.total = 0 THEN NULL ELSE CAST(g.revenue AS DOUBLE) / CAST(y.total AS DOUBLE) END AS share
FROM g JOIN y ON g.year = y.year

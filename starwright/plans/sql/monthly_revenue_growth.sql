WITH m AS (
  SELECT t.year, t.month, CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue, t.year * 12 + t.month - 1 AS idx
  FROM dw_fact_sales f JOIN dw_dim_time t ON f.date_id = t.date_id
  WHERE t.year IS NOT NULL AND t.month IS NOT NULL
  GROUP BY t.year, t.month
)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.idx = m.idx - 1

WITH r AS (
  SELECT d.dealer_no, d.dealer_name, d.dealer_region, sum(f.price) AS revenue, count(*) AS sales
  FROM dw_fact_sales f JOIN dw_dim_dealer d ON f.dealer_no = d.dealer_no
  GROUP BY d.dealer_no, d.dealer_name, d.dealer_region
)
SELECT a.dealer_no, a.dealer_name, a.dealer_region, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(a.sales AS BIGINT) AS sales,
       CAST(1 + (SELECT count(*) FROM r b WHERE b.dealer_region IS NOT DISTINCT FROM a.dealer_region AND b.revenue > a.revenue) AS INTEGER) AS region_rank
FROM r a

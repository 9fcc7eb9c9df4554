WITH a AS (
  SELECT DISTINCT x.document_number, CAST(year(t.date) AS INT) AS year, CAST(month(t.date) AS INT) AS month,
         year(t.date) * 12 + month(t.date) - 1 AS idx
  FROM dw_fact_customer_activity x JOIN dw_dim_time t ON x.date_id = t.date_id
  WHERE t.date IS NOT NULL
), f AS (SELECT document_number, min(idx) AS first_idx FROM a GROUP BY document_number)
SELECT a.year, a.month, CAST(count(DISTINCT a.document_number) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN a.idx = f.first_idx THEN a.document_number END) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT a.document_number) - count(DISTINCT CASE WHEN a.idx = f.first_idx THEN a.document_number END) AS BIGINT) AS returning_customers
FROM a JOIN f ON a.document_number = f.document_number
GROUP BY a.year, a.month

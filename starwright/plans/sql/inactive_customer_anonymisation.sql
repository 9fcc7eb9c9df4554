WITH purchases AS (
  SELECT customer_id, NULL::INTEGER AS document_number, date_id FROM dw_fact_sales
  UNION ALL SELECT customer_id, NULL, date_id FROM dw_fact_dealers
  UNION ALL SELECT customer_id, NULL, date_id FROM dw_fact_cars
  UNION ALL SELECT NULL, document_number, date_id FROM dw_fact_customer_activity
), dated AS (
  SELECT p.customer_id, p.document_number, t.date FROM purchases p JOIN dw_dim_time t USING (date_id) WHERE t.date IS NOT NULL
), recent AS (
  SELECT * FROM dated WHERE date >= (SELECT max(date) FROM dated) - 730
), active_ids AS (
  SELECT DISTINCT customer_id FROM recent WHERE customer_id IS NOT NULL
), active_numbers AS (
  SELECT document_number FROM recent WHERE document_number IS NOT NULL
  UNION SELECT document_number FROM dw_dim_customer WHERE document_number IS NOT NULL AND customer_id IN (FROM active_ids)
), marked AS (
  SELECT c.*, a.customer_id IS NULL AND n.document_number IS NULL AND EXISTS (FROM dated) AS anonymised
  FROM dw_dim_customer c
  LEFT JOIN active_ids a ON c.customer_id = a.customer_id
  LEFT JOIN active_numbers n ON c.document_number = n.document_number
)
SELECT customer_id, CASE WHEN NOT anonymised THEN customer_name END AS customer_name, anonymised FROM marked

WITH bought AS (
  SELECT DISTINCT a.document_number, t.date, c.car_ident, c.company
  FROM dw_fact_customer_activity a JOIN dw_dim_time t ON a.date_id = t.date_id JOIN dw_dim_car c ON a.car_id = c.car_id
  WHERE t.date IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (
    PARTITION BY document_number ORDER BY date, car_ident NULLS LAST, company NULLS LAST) AS place
  FROM bought
), pairs AS (
  SELECT a.company AS from_company, b.company AS to_company, count(*) AS purchases
  FROM placed a JOIN placed b ON a.document_number IS NOT DISTINCT FROM b.document_number AND b.place = a.place + 1
  GROUP BY a.company, b.company
)
SELECT from_company, to_company, purchases,
       CAST(purchases AS DOUBLE) / CAST(sum(purchases) OVER (PARTITION BY from_company) AS DOUBLE) AS share
FROM pairs

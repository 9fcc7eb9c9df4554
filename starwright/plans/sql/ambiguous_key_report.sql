WITH cust AS (
  SELECT document_number, count(*) AS dim_rows FROM dw_dim_customer GROUP BY document_number HAVING count(*) > 1
), car AS (
  SELECT car_ident, count(*) AS dim_rows FROM dw_dim_car GROUP BY car_ident HAVING count(*) > 1
)
SELECT 'customer' AS dimension, CAST(a.document_number AS VARCHAR) AS natural_key, CAST(a.dim_rows AS BIGINT) AS dim_rows,
       CAST((SELECT count(*) FROM dw_fact_sales f JOIN dw_dim_customer c ON f.customer_id = c.customer_id
             WHERE c.document_number IS NOT DISTINCT FROM a.document_number) AS BIGINT) AS fact_sales_rows
FROM cust a
UNION ALL
SELECT 'car', a.car_ident, CAST(a.dim_rows AS BIGINT),
       CAST((SELECT count(*) FROM dw_fact_sales f JOIN dw_dim_car c ON f.car_id = c.car_id
             WHERE c.car_ident IS NOT DISTINCT FROM a.car_ident) AS BIGINT)
FROM car a

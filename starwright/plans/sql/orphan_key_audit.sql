WITH links(fact_table, fk_column, dim_table) AS (VALUES
  ('dw_fact_sales', 'car_id', 'dw_dim_car'), ('dw_fact_sales', 'date_id', 'dw_dim_time'),
  ('dw_fact_sales', 'customer_id', 'dw_dim_customer'), ('dw_fact_sales', 'dealer_no', 'dw_dim_dealer'),
  ('dw_fact_customer_activity', 'date_id', 'dw_dim_time'), ('dw_fact_customer_activity', 'dealer_no', 'dw_dim_dealer'),
  ('dw_fact_customer_activity', 'car_id', 'dw_dim_car'), ('dw_fact_dealers', 'date_id', 'dw_dim_time'),
  ('dw_fact_dealers', 'car_id', 'dw_dim_car'), ('dw_fact_dealers', 'customer_id', 'dw_dim_customer'),
  ('dw_fact_cars', 'customer_id', 'dw_dim_customer'), ('dw_fact_cars', 'date_id', 'dw_dim_time'),
  ('dw_fact_cars', 'dealer_no', 'dw_dim_dealer')
), fk AS (
  SELECT 'dw_fact_sales' AS f, 'car_id' AS c, car_id AS k FROM dw_fact_sales
  UNION ALL SELECT 'dw_fact_sales', 'date_id', date_id FROM dw_fact_sales
  UNION ALL SELECT 'dw_fact_sales', 'customer_id', customer_id FROM dw_fact_sales
  UNION ALL SELECT 'dw_fact_sales', 'dealer_no', dealer_no FROM dw_fact_sales
  UNION ALL SELECT 'dw_fact_customer_activity', 'date_id', date_id FROM dw_fact_customer_activity
  UNION ALL SELECT 'dw_fact_customer_activity', 'dealer_no', dealer_no FROM dw_fact_customer_activity
  UNION ALL SELECT 'dw_fact_customer_activity', 'car_id', car_id FROM dw_fact_customer_activity
  UNION ALL SELECT 'dw_fact_dealers', 'date_id', date_id FROM dw_fact_dealers
  UNION ALL SELECT 'dw_fact_dealers', 'car_id', car_id FROM dw_fact_dealers
  UNION ALL SELECT 'dw_fact_dealers', 'customer_id', customer_id FROM dw_fact_dealers
  UNION ALL SELECT 'dw_fact_cars', 'customer_id', customer_id FROM dw_fact_cars
  UNION ALL SELECT 'dw_fact_cars', 'date_id', date_id FROM dw_fact_cars
  UNION ALL SELECT 'dw_fact_cars', 'dealer_no', dealer_no FROM dw_fact_cars
), keys AS (
  SELECT 'dw_dim_car' AS d, car_id AS k FROM dw_dim_car
  UNION ALL SELECT 'dw_dim_time', date_id FROM dw_dim_time
  UNION ALL SELECT 'dw_dim_customer', customer_id FROM dw_dim_customer
  UNION ALL SELECT 'dw_dim_dealer', dealer_no FROM dw_dim_dealer
), orphans AS (
  SELECT l.fact_table, l.fk_column, fk.k
  FROM links l JOIN fk ON fk.f = l.fact_table AND fk.c = l.fk_column
  WHERE fk.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys WHERE keys.d = l.dim_table AND keys.k = fk.k)
)
SELECT l.fact_table, l.fk_column, l.dim_table,
       CAST((SELECT count(*) FROM orphans o WHERE o.fact_table = l.fact_table AND o.fk_column = l.fk_column) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(DISTINCT o.k) FROM orphans o WHERE o.fact_table = l.fact_table AND o.fk_column = l.fk_column) AS BIGINT) AS orphan_keys
FROM links l

WITH customers AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY document_number) AS stays FROM dw_dim_customer
), cars AS (
  SELECT car_id, min(car_id) OVER (PARTITION BY car_ident) AS stays FROM dw_dim_car
), linked AS (
  SELECT s.*, coalesce(c.stays, s.customer_id) AS new_customer, coalesce(k.stays, s.car_id) AS new_car
  FROM dw_fact_sales s
  LEFT JOIN customers c ON s.customer_id = c.customer_id
  LEFT JOIN cars k ON s.car_id = k.car_id
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY new_car, date_id, new_customer, dealer_no, price, car_id, customer_id) AS same_links,
         row_number() OVER (PARTITION BY new_car, date_id, new_customer, dealer_no, price ORDER BY sale_id) AS place
  FROM linked
), real_sales AS (
  SELECT *, max(same_links) OVER (PARTITION BY new_car, date_id, new_customer, dealer_no, price) AS sales FROM counted
)
SELECT sale_id, new_car AS car_id, date_id, new_customer AS customer_id, dealer_no, price
FROM real_sales WHERE place <= sales

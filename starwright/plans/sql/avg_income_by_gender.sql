SELECT CASE WHEN gender = 'M' THEN 'masculino' ELSE 'femenino' END AS gender,
       CAST(round(avg(annual_income)) AS INTEGER) AS avg_income
FROM dw_fact_customer_activity
GROUP BY gender

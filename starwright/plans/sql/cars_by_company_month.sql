SELECT x.company, y.year, y.month, CAST(count(*) AS BIGINT) AS "count"
FROM dw_fact_cars x, dw_dim_time y
WHERE x.date_id = y.date_id
GROUP BY x.company, y.year, y.month
ORDER BY x.company NULLS LAST, y.year NULLS LAST, y.month NULLS LAST

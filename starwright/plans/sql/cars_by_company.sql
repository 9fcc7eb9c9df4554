SELECT x.company, CAST(count(*) AS BIGINT) AS "count"
FROM dw_fact_cars x
GROUP BY x.company

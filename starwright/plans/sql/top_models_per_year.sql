WITH u AS (
  SELECT t.year, x.company, x.model, count(*) AS units
  FROM dw_fact_cars x JOIN dw_dim_time t ON x.date_id = t.date_id
  WHERE t.year IS NOT NULL
  GROUP BY t.year, x.company, x.model
), r AS (
  SELECT a.*, 1 + (SELECT count(*) FROM u b WHERE b.year = a.year AND b.units > a.units) AS rnk FROM u a
)
SELECT year, company, model, CAST(units AS BIGINT) AS units, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 5

WITH d AS (
  SELECT * FROM sale_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), kept AS (
  SELECT * FROM d
  WHERE NOT (source_file LIKE '%\_resend.csv' ESCAPE '\' AND EXISTS (
    SELECT 1 FROM d o
    WHERE o.source_file = left(d.source_file, length(d.source_file) - 11) || '.csv'
      AND o.line_no = d.line_no
      AND o.car_ident IS NOT DISTINCT FROM d.car_ident AND o.date IS NOT DISTINCT FROM d.date AND o.customer_name IS NOT DISTINCT FROM d.customer_name AND o.document_number IS NOT DISTINCT FROM d.document_number AND o.gender IS NOT DISTINCT FROM d.gender AND o.annual_income IS NOT DISTINCT FROM d.annual_income AND o.dealer_name IS NOT DISTINCT FROM d.dealer_name AND o.dealer_region IS NOT DISTINCT FROM d.dealer_region AND o.company IS NOT DISTINCT FROM d.company AND o.model IS NOT DISTINCT FROM d.model AND o.engine IS NOT DISTINCT FROM d.engine AND o.transmission IS NOT DISTINCT FROM d.transmission AND o.color IS NOT DISTINCT FROM d.color AND o.body_style IS NOT DISTINCT FROM d.body_style AND o.price_usd IS NOT DISTINCT FROM d.price_usd))
)
SELECT source_file, line_no, received_at, car_ident, date, customer_name, document_number, gender, annual_income, dealer_name, dealer_region, company, model, engine, transmission, color, body_style, price_usd FROM kept

WITH c_t AS (
  SELECT source_file, line_no, replace(line, '"', '') AS t FROM feed_lines
), c_h AS (
  SELECT source_file, string_split(t, ',') AS header FROM c_t WHERE line_no = 1
), c_d AS (
  SELECT c_t.source_file, c_t.line_no, string_split(c_t.t, ',') AS f, c_h.header
  FROM c_t JOIN c_h ON c_t.source_file = c_h.source_file
  WHERE c_t.line_no > 1 AND c_t.t <> ''
), d AS (
  SELECT source_file, line_no, CAST(NULL AS TIMESTAMPTZ) AS received_at,
    f[list_position(header, 'Car_Ident')] AS car_ident,
    f[list_position(header, 'Date')] AS date,
    f[list_position(header, 'Customer_Name')] AS customer_name,
    f[list_position(header, 'Document_Number')] AS document_number,
    f[list_position(header, 'Gender')] AS gender,
    f[list_position(header, 'Annual_Income')] AS annual_income,
    f[list_position(header, 'Dealer_Name')] AS dealer_name,
    f[list_position(header, 'Dealer_Region')] AS dealer_region,
    f[list_position(header, 'Company')] AS company,
    f[list_position(header, 'Model')] AS model,
    f[list_position(header, 'Engine')] AS engine,
    f[list_position(header, 'Transmission')] AS transmission,
    f[list_position(header, 'Color')] AS color,
    f[list_position(header, 'Body_Style')] AS body_style,
    f[list_position(header, 'PriceUSD')] AS price_usd
  FROM c_d WHERE len(f) <= len(header)
)
SELECT source_file, line_no, CASE WHEN car_ident IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE car_ident END AS car_ident, CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date, CASE WHEN customer_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_name END AS customer_name, CASE WHEN document_number IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE document_number END AS document_number, CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gender END AS gender, CASE WHEN annual_income IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE annual_income END AS annual_income, CASE WHEN dealer_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dealer_name END AS dealer_name, CASE WHEN dealer_region IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dealer_region END AS dealer_region, CASE WHEN company IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE company END AS company, CASE WHEN model IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE model END AS model, CASE WHEN engine IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE engine END AS engine, CASE WHEN transmission IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transmission END AS transmission, CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE color END AS color, CASE WHEN body_style IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE body_style END AS body_style, CASE WHEN price_usd IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE price_usd END AS price_usd FROM d

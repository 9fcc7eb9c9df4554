WITH t AS (
  SELECT source_file, line_no, string_split(replace(line, '"', ''), ',') AS f FROM feed_lines WHERE replace(line, '"', '') <> ''
), h AS (
  SELECT source_file, f AS header FROM t WHERE line_no = 1
), names AS (
  SELECT source_file, unnest(header) AS column_name, unnest(range(1, len(header) + 1)) AS place, len(header) AS width FROM h
), v AS (
  SELECT names.source_file, column_name,
    regexp_replace(CASE WHEN f[place] NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f[place] END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v
  FROM names LEFT JOIN t ON t.source_file = names.source_file AND t.line_no > 1 AND len(f) <= width
)
SELECT source_file, column_name,
  CASE
    WHEN count(v) = 0 THEN 'string'
    WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
    WHEN bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(ltrim(v, '+') AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_matches(v, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN 'double'
    WHEN bool_and(
      (regexp_matches(v, '^\d{1,2}/\d{1,2}/\d{4}( 00:00:00)?$') AND try_strptime(regexp_extract(v, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%m/%d/%Y') IS NOT NULL)
      OR (regexp_matches(v, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)) FILTER (v IS NOT NULL) THEN 'date'
    ELSE 'string'
  END AS column_type,
  count(v) AS value_count
FROM v GROUP BY source_file, column_name

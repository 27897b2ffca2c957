SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM airports_dat) AS airport_rows,
  (SELECT CAST(count(DISTINCT CASE WHEN country IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END) AS BIGINT) FROM airports_dat) AS airport_countries,
  (SELECT CAST(count(*) AS BIGINT) FROM routes_dat) AS route_rows,
  (SELECT CAST(count(DISTINCT CASE WHEN airline IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE airline END) AS BIGINT) FROM routes_dat) AS route_airlines,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_routes WHERE stops = 0) AS direct_routes

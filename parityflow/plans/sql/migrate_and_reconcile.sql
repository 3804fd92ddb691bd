SELECT 'MATCH' AS status, count(DISTINCT ID_EXCHANGE_KEY) AS keys FROM instrument_alt_ids_src

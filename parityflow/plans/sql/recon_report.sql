WITH a AS (
  SELECT DISTINCT ID_EXCHANGE_KEY AS k,
         md5(concat_ws('|',
             coalesce(CAST(ID_EXCHANGE_KEY AS VARCHAR), '__NULL__'),
             coalesce(CAST(ID_IMNT AS VARCHAR), '__NULL__'),
             coalesce(ID_TYP_ALT_IMNT, '__NULL__'),
             coalesce(ID_IMNT_ALT, '__NULL__'),
             coalesce(CAST(ID_EXCH AS VARCHAR), '__NULL__'),
             coalesce(ID_VIEW_FLAG, '__NULL__'),
             coalesce(strftime(DT_CHG_GRD, '%Y-%m-%d %H:%M:%S.%f'), '__NULL__'),
             coalesce(ID_DEL_GRD, '__NULL__'),
             coalesce(CAST(ID_OWN_GRD AS VARCHAR), '__NULL__'))) AS h
  FROM instrument_alt_ids_src),
b AS (
  SELECT DISTINCT id_exchange_key AS k,
         md5(concat_ws('|',
             coalesce(CAST(id_exchange_key AS VARCHAR), '__NULL__'),
             coalesce(CAST(id_imnt AS VARCHAR), '__NULL__'),
             coalesce(id_typ_alt_imnt, '__NULL__'),
             coalesce(id_imnt_alt, '__NULL__'),
             coalesce(CAST(id_exch AS VARCHAR), '__NULL__'),
             coalesce(id_view_flag, '__NULL__'),
             coalesce(strftime(dt_chg_grd, '%Y-%m-%d %H:%M:%S.%f'), '__NULL__'),
             coalesce(id_del_grd, '__NULL__'),
             coalesce(CAST(CAST(id_own_grd AS BIGINT) AS VARCHAR), '__NULL__'))) AS h
  FROM instrument_alt_ids_tgt),
diff AS (
  SELECT coalesce(a.k, b.k) AS id_exchange_key, a.h AS hash_a, b.h AS hash_b,
         CASE WHEN a.h IS NULL THEN 'ROGUE IN B'
              WHEN b.h IS NULL THEN 'MISSING IN B'
              WHEN a.h = b.h THEN 'MATCH' ELSE 'MISMATCH' END AS status
  FROM a FULL OUTER JOIN b ON a.k = b.k),
ka AS (SELECT DISTINCT job_id, job_type FROM job_configs),
kb AS (SELECT DISTINCT job_id, job_type FROM service_config),
side AS (
  SELECT CASE WHEN a_present IS NULL THEN 'ROGUE IN B' WHEN b_present IS NULL THEN 'MISSING IN B' ELSE 'MATCH' END AS status
  FROM (SELECT *, true AS a_present FROM ka) ka FULL OUTER JOIN (SELECT *, true AS b_present FROM kb) kb
    ON ka.job_id IS NOT DISTINCT FROM kb.job_id AND ka.job_type IS NOT DISTINCT FROM kb.job_type)
SELECT 'instrument_alt_ids' AS pair_name,
  count(*) FILTER (WHERE status = 'MATCH') AS match, count(*) FILTER (WHERE status = 'MISMATCH') AS mismatch,
  count(*) FILTER (WHERE status = 'MISSING IN B') AS missing_in_b, count(*) FILTER (WHERE status = 'ROGUE IN B') AS rogue_in_b
FROM diff
UNION ALL
SELECT 'job_side_config',
  count(*) FILTER (WHERE status = 'MATCH'), count(*) FILTER (WHERE status = 'MISMATCH'),
  count(*) FILTER (WHERE status = 'MISSING IN B'), count(*) FILTER (WHERE status = 'ROGUE IN B')
FROM side

WITH a AS (
  SELECT DISTINCT ID_EXCHANGE_KEY AS k, ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCH AS id_exch, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd, ID_DEL_GRD AS id_del_grd, ID_OWN_GRD AS id_own_grd
  FROM instrument_alt_ids_src),
b AS (
  SELECT DISTINCT id_exchange_key AS k, id_imnt, id_typ_alt_imnt, id_imnt_alt, id_exch, id_view_flag, dt_chg_grd, id_del_grd,
         CAST(id_own_grd AS INTEGER) AS id_own_grd
  FROM instrument_alt_ids_tgt),
j AS (
  SELECT coalesce(a.k, b.k) AS id_exchange_key,
         CASE WHEN a.k IS NULL THEN 'ROGUE IN B' WHEN b.k IS NULL THEN 'MISSING IN B' ELSE 'MATCH' END AS ks,
         a.id_imnt AS id_imnt_a, b.id_imnt AS id_imnt_b,
         a.id_typ_alt_imnt AS id_typ_alt_imnt_a, b.id_typ_alt_imnt AS id_typ_alt_imnt_b,
         a.id_imnt_alt AS id_imnt_alt_a, b.id_imnt_alt AS id_imnt_alt_b,
         a.id_exch AS id_exch_a, b.id_exch AS id_exch_b,
         a.id_view_flag AS id_view_flag_a, b.id_view_flag AS id_view_flag_b,
         a.dt_chg_grd AS dt_chg_grd_a, b.dt_chg_grd AS dt_chg_grd_b,
         a.id_del_grd AS id_del_grd_a, b.id_del_grd AS id_del_grd_b,
         a.id_own_grd AS id_own_grd_a, b.id_own_grd AS id_own_grd_b
  FROM a FULL OUTER JOIN b ON a.k = b.k)
SELECT id_exchange_key, ks AS id_exchange_key_status,
  id_imnt_a, id_imnt_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_imnt_a IS NOT DISTINCT FROM id_imnt_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_imnt_status,
  id_typ_alt_imnt_a, id_typ_alt_imnt_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_typ_alt_imnt_a IS NOT DISTINCT FROM id_typ_alt_imnt_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_typ_alt_imnt_status,
  id_imnt_alt_a, id_imnt_alt_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_imnt_alt_a IS NOT DISTINCT FROM id_imnt_alt_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_imnt_alt_status,
  id_exch_a, id_exch_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_exch_a IS NOT DISTINCT FROM id_exch_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_exch_status,
  id_view_flag_a, id_view_flag_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_view_flag_a IS NOT DISTINCT FROM id_view_flag_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_view_flag_status,
  dt_chg_grd_a, dt_chg_grd_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN dt_chg_grd_a IS NOT DISTINCT FROM dt_chg_grd_b THEN 'MATCH' ELSE 'MISMATCH' END AS dt_chg_grd_status,
  id_del_grd_a, id_del_grd_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_del_grd_a IS NOT DISTINCT FROM id_del_grd_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_del_grd_status,
  id_own_grd_a, id_own_grd_b, CASE WHEN ks <> 'MATCH' THEN ks WHEN id_own_grd_a IS NOT DISTINCT FROM id_own_grd_b THEN 'MATCH' ELSE 'MISMATCH' END AS id_own_grd_status
FROM j

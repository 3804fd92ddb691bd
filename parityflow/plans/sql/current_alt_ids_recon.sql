WITH src AS (SELECT DISTINCT * FROM instrument_alt_ids_src),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID_IMNT, ID_TYP_ALT_IMNT, ID_EXCH ORDER BY DT_CHG_GRD DESC NULLS LAST, ID_EXCHANGE_KEY DESC) AS rn
  FROM src),
cur AS (
  SELECT ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_EXCH AS id_exch, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCHANGE_KEY AS id_exchange_key, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd
  FROM ranked WHERE rn = 1 AND ID_DEL_GRD IS DISTINCT FROM 'Y'),
tgt_named AS (SELECT id_imnt AS ID_IMNT, id_typ_alt_imnt AS ID_TYP_ALT_IMNT, id_exchange_key AS ID_EXCHANGE_KEY, id_imnt_alt AS ID_IMNT_ALT, id_exch AS ID_EXCH, id_view_flag AS ID_VIEW_FLAG, dt_chg_grd AS DT_CHG_GRD, id_del_grd AS ID_DEL_GRD, CAST(id_own_grd AS INTEGER) AS ID_OWN_GRD FROM instrument_alt_ids_tgt),
srcb AS (SELECT DISTINCT * FROM tgt_named),
rankedb AS (
  SELECT *, row_number() OVER (PARTITION BY ID_IMNT, ID_TYP_ALT_IMNT, ID_EXCH ORDER BY DT_CHG_GRD DESC NULLS LAST, ID_EXCHANGE_KEY DESC) AS rn
  FROM srcb),
curb AS (
  SELECT ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_EXCH AS id_exch, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCHANGE_KEY AS id_exchange_key, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd
  FROM rankedb WHERE rn = 1 AND ID_DEL_GRD IS DISTINCT FROM 'Y'),
j AS (
  SELECT coalesce(a.id_imnt, b.id_imnt) AS id_imnt, coalesce(a.id_typ_alt_imnt, b.id_typ_alt_imnt) AS id_typ_alt_imnt, coalesce(a.id_exch, b.id_exch) AS id_exch,
         a.id_imnt_alt AS id_imnt_alt_a, b.id_imnt_alt AS id_imnt_alt_b, a.id_view_flag AS id_view_flag_a, b.id_view_flag AS id_view_flag_b,
         a.id_imnt IS NOT NULL AS in_a, b.id_imnt IS NOT NULL AS in_b
  FROM cur a FULL OUTER JOIN curb b
    ON a.id_imnt = b.id_imnt AND a.id_typ_alt_imnt = b.id_typ_alt_imnt AND a.id_exch IS NOT DISTINCT FROM b.id_exch)
SELECT id_imnt, id_typ_alt_imnt, id_exch, id_imnt_alt_a, id_imnt_alt_b, id_view_flag_a, id_view_flag_b,
  CASE WHEN NOT in_a THEN 'ROGUE IN B' WHEN NOT in_b THEN 'MISSING IN B'
       WHEN id_imnt_alt_a IS NOT DISTINCT FROM id_imnt_alt_b AND id_view_flag_a IS NOT DISTINCT FROM id_view_flag_b THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM j

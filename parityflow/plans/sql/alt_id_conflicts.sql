WITH src AS (SELECT DISTINCT * FROM instrument_alt_ids_src),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID_IMNT, ID_TYP_ALT_IMNT, ID_EXCH ORDER BY DT_CHG_GRD DESC NULLS LAST, ID_EXCHANGE_KEY DESC) AS rn
  FROM src),
cur AS (
  SELECT ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_EXCH AS id_exch, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCHANGE_KEY AS id_exchange_key, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd
  FROM ranked WHERE rn = 1 AND ID_DEL_GRD IS DISTINCT FROM 'Y'),
n AS (SELECT id_typ_alt_imnt, id_exch, upper(regexp_replace(id_imnt_alt, '^\s+|\s+$', '', 'g')) AS alt_id, id_imnt FROM cur)
SELECT id_typ_alt_imnt, id_exch, alt_id, count(DISTINCT id_imnt) AS instruments, min(id_imnt) AS min_id_imnt, max(id_imnt) AS max_id_imnt
FROM n WHERE alt_id IS NOT NULL AND alt_id <> '' GROUP BY ALL HAVING count(DISTINCT id_imnt) >= 2

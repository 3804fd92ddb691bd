WITH src AS (SELECT DISTINCT * FROM instrument_alt_ids_src),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID_IMNT, ID_TYP_ALT_IMNT, ID_EXCH ORDER BY DT_CHG_GRD DESC NULLS LAST, ID_EXCHANGE_KEY DESC) AS rn
  FROM src),
cur AS (
  SELECT ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_EXCH AS id_exch, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCHANGE_KEY AS id_exchange_key, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd
  FROM ranked WHERE rn = 1 AND ID_DEL_GRD IS DISTINCT FROM 'Y'),
lk AS (SELECT DISTINCT id_typ_alt_imnt, id_imnt_alt AS alt_id FROM instrument_alt_ids_tgt WHERE id_imnt_alt IS NOT NULL),
ref AS (SELECT DISTINCT id_typ_alt_imnt, upper(regexp_replace(id_imnt_alt, '^\s+|\s+$', '', 'g')) AS n, id_imnt FROM cur)
SELECT DISTINCT lk.id_typ_alt_imnt, lk.alt_id, ref.id_imnt FROM lk LEFT JOIN ref ON lk.id_typ_alt_imnt = ref.id_typ_alt_imnt AND upper(regexp_replace(lk.alt_id, '^\s+|\s+$', '', 'g')) = ref.n

WITH RECURSIVE src AS (SELECT DISTINCT * FROM instrument_alt_ids_src),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID_IMNT, ID_TYP_ALT_IMNT, ID_EXCH ORDER BY DT_CHG_GRD DESC NULLS LAST, ID_EXCHANGE_KEY DESC) AS rn
  FROM src),
cur AS (
  SELECT ID_IMNT AS id_imnt, ID_TYP_ALT_IMNT AS id_typ_alt_imnt, ID_EXCH AS id_exch, ID_IMNT_ALT AS id_imnt_alt,
         ID_EXCHANGE_KEY AS id_exchange_key, ID_VIEW_FLAG AS id_view_flag, DT_CHG_GRD AS dt_chg_grd
  FROM ranked WHERE rn = 1 AND ID_DEL_GRD IS DISTINCT FROM 'Y'),
n AS (SELECT id_typ_alt_imnt, id_exch, upper(regexp_replace(id_imnt_alt, '^\s+|\s+$', '', 'g')) AS alt_id, id_imnt FROM cur),
held AS (SELECT DISTINCT * FROM n WHERE alt_id IS NOT NULL AND alt_id <> ''),
links AS (
  SELECT DISTINCT a.id_imnt AS a, b.id_imnt AS b FROM held a JOIN held b
  ON a.id_typ_alt_imnt = b.id_typ_alt_imnt AND a.alt_id = b.alt_id AND a.id_exch IS NOT DISTINCT FROM b.id_exch AND a.id_imnt <> b.id_imnt),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS id_imnt, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT id_imnt, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups

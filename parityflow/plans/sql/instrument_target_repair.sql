WITH a AS (SELECT DISTINCT * FROM instrument_alt_ids_src),
b AS (SELECT DISTINCT * FROM instrument_alt_ids_tgt),
j AS (
  SELECT coalesce(a.ID_EXCHANGE_KEY, b.id_exchange_key) AS id_exchange_key,
    CASE WHEN b.id_exchange_key IS NULL THEN 'INSERT' WHEN a.ID_EXCHANGE_KEY IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
    list_filter([
      CASE WHEN a.DT_CHG_GRD IS DISTINCT FROM b.dt_chg_grd THEN 'dt_chg_grd' END,
      CASE WHEN a.ID_DEL_GRD IS DISTINCT FROM b.id_del_grd THEN 'id_del_grd' END,
      CASE WHEN a.ID_EXCH IS DISTINCT FROM b.id_exch THEN 'id_exch' END,
      CASE WHEN a.ID_IMNT IS DISTINCT FROM b.id_imnt THEN 'id_imnt' END,
      CASE WHEN a.ID_IMNT_ALT IS DISTINCT FROM b.id_imnt_alt THEN 'id_imnt_alt' END,
      CASE WHEN a.ID_OWN_GRD IS DISTINCT FROM CAST(b.id_own_grd AS INTEGER) THEN 'id_own_grd' END,
      CASE WHEN a.ID_TYP_ALT_IMNT IS DISTINCT FROM b.id_typ_alt_imnt THEN 'id_typ_alt_imnt' END,
      CASE WHEN a.ID_VIEW_FLAG IS DISTINCT FROM b.id_view_flag THEN 'id_view_flag' END], lambda c: c IS NOT NULL) AS changed
  FROM a FULL JOIN b ON a.ID_EXCHANGE_KEY = b.id_exchange_key)
SELECT id_exchange_key, action, CASE WHEN action = 'UPDATE' THEN changed END AS changed_columns
FROM j WHERE action <> 'UPDATE' OR len(changed) > 0

WITH mark AS (
  SELECT max(TRY_CAST(start_time AS TIMESTAMPTZ)) AS m FROM job_runs
  WHERE job_id = 'instrument_master' AND job_type = 'sourcing' AND status = 'COMPLETED'),
chg AS (
  SELECT s.ID_IMNT AS id_imnt, s.ID_TYP_ALT_IMNT AS id_typ_alt_imnt, s.ID_EXCHANGE_KEY AS id_exchange_key, s.ID_IMNT_ALT AS id_imnt_alt,
         s.ID_EXCH AS id_exch, s.ID_VIEW_FLAG AS id_view_flag, s.DT_CHG_GRD AS dt_chg_grd, s.ID_DEL_GRD AS id_del_grd, s.ID_OWN_GRD AS id_own_grd
  FROM instrument_alt_ids_src s, mark
  WHERE mark.m IS NULL OR (s.DT_CHG_GRD IS NOT NULL AND s.DT_CHG_GRD >= CAST(timezone('UTC', mark.m) AS TIMESTAMP)))
SELECT * FROM chg

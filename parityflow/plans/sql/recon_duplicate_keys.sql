SELECT 'A' AS side, ID_EXCHANGE_KEY AS id_exchange_key, count(*) AS row_count, count(DISTINCT (ID_IMNT, ID_TYP_ALT_IMNT, ID_IMNT_ALT, ID_EXCH, ID_VIEW_FLAG, DT_CHG_GRD, ID_DEL_GRD, ID_OWN_GRD)) AS distinct_rows
FROM instrument_alt_ids_src GROUP BY ID_EXCHANGE_KEY HAVING count(*) >= 2
UNION ALL
SELECT 'B', id_exchange_key, count(*), count(DISTINCT (id_imnt, id_typ_alt_imnt, id_imnt_alt, id_exch, id_view_flag, dt_chg_grd, id_del_grd, id_own_grd))
FROM instrument_alt_ids_tgt GROUP BY id_exchange_key HAVING count(*) >= 2

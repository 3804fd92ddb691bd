SELECT id_imnt, id_typ_alt_imnt, id_exchange_key, id_imnt_alt, id_exch, id_view_flag, dt_chg_grd, id_del_grd, CAST(id_own_grd AS INTEGER) AS id_own_grd FROM instrument_alt_ids_tgt

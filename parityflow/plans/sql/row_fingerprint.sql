SELECT ID_EXCHANGE_KEY AS id_exchange_key,
       md5(concat_ws('|',
           coalesce(CAST(ID_EXCHANGE_KEY AS VARCHAR), '__NULL__'),
           coalesce(CAST(ID_IMNT AS VARCHAR), '__NULL__'),
           coalesce(ID_TYP_ALT_IMNT, '__NULL__'),
           coalesce(ID_IMNT_ALT, '__NULL__'),
           coalesce(CAST(ID_EXCH AS VARCHAR), '__NULL__'),
           coalesce(ID_VIEW_FLAG, '__NULL__'),
           coalesce(strftime(DT_CHG_GRD, '%Y-%m-%d %H:%M:%S.%f'), '__NULL__'),
           coalesce(ID_DEL_GRD, '__NULL__'),
           coalesce(CAST(ID_OWN_GRD AS VARCHAR), '__NULL__'))) AS row_hash
FROM instrument_alt_ids_src

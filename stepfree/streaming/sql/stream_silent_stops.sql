SELECT code_stif_res, code_stif_arret, max(traffic_day) AS last_day,
       first(station ORDER BY traffic_day DESC, row_ord) AS id_zdc,
       max(last_day) OVER () - last_day AS silent_days, silent_days > 14 AS is_silent
FROM typed
WHERE has_stop AND year(traffic_day) BETWEEN 2015 AND 2024
GROUP BY code_stif_res, code_stif_arret

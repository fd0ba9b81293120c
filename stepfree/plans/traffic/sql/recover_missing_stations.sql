SELECT lacking.row_ord, donor.station AS recovered_id_zdc, donor.row_ord AS donor_ord,
       abs(donor.traffic_day - lacking.traffic_day) AS days_apart
FROM (FROM typed WHERE station IS NULL) lacking
LEFT JOIN (FROM typed WHERE station > 0 AND traffic_day IS NOT NULL) donor
    ON donor.code_stif_res = lacking.code_stif_res AND donor.code_stif_arret = lacking.code_stif_arret
       AND lacking.traffic_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lacking.row_ord ORDER BY days_apart, donor.traffic_day, donor.row_ord) = 1

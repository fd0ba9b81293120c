SELECT station AS id_zdc,
       EXISTS (FROM typed_2024 WHERE station = s.station) AS in_validations,
       EXISTS (FROM areas WHERE station = s.station) AS in_stop_areas,
       EXISTS (FROM kept_areas WHERE station = s.station) AS has_kept_area,
       EXISTS (FROM areas JOIN ratings ON area_id = zdaid WHERE station = s.station) AS in_accessibility
FROM (SELECT station FROM typed_2024 UNION SELECT station FROM areas) s
WHERE station IS NOT NULL

SELECT row_ord AS validation_ord, area_ord, rating_ord, jour, station AS id_zdc, categorie_titre, entries AS nb_vald,
       zdaid, accessibility_level_id
FROM typed_2024 JOIN rated_areas USING (station)

SELECT v.row_ord AS validation_ord, area_ord, rating_ord, jour, code_stif_res, code_stif_arret, libelle_arret,
       station AS id_zdc, categorie_titre, entries AS nb_vald, zdaid, station AS zdcid, zdaname, zdatown, zdatype,
       zdaid AS stop_point_id, accessibility_level_id, accessibility_level_name
FROM typed_2024 v JOIN rated_areas USING (station)

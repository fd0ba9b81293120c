SELECT row_ord, source_file, loaded_at, jour, code_stif_res, code_stif_arret, libelle_arret, station AS id_zdc,
       categorie_titre, entries AS nb_vald, traffic_day
FROM typed_2024
WHERE station IS NOT NULL

SELECT station AS id_zdc, jour, categorie_titre, row_ord, entries AS nb_vald FROM first_rows_2024

SELECT jour, station AS id_zdc, code_stif_arret, categorie_titre, nb_vald, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, jour, station, code_stif_arret, categorie_titre, nb_vald) AS sort_no
FROM typed_2024
WHERE COLUMNS(['jour', 'station', 'code_stif_arret', 'categorie_titre', 'nb_vald']) IS NOT NULL
GROUP BY jour, station, code_stif_arret, categorie_titre, nb_vald
HAVING count(*) > 1

SELECT row_ord, jour, code_stif_res, code_stif_arret, categorie_titre, entries AS nb_vald,
       q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM (
    SELECT *, quantile_cont(entries, 0.25) OVER peers AS q1, quantile_cont(entries, 0.75) OVER peers AS q3
    FROM typed_2024
    WHERE has_stop
    WINDOW peers AS (PARTITION BY code_stif_res, code_stif_arret, categorie_titre)
)
WHERE entries < fence_low OR entries > fence_high

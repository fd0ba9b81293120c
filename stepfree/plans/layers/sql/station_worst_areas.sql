SELECT station AS id_zdc, score_pmr, score_pmr_label, zdaname, zdatown, zdatype, x_m, y_m, total_validations
FROM worst_areas LEFT JOIN totals USING (station)

SELECT id_zdc, score_pmr, score_pmr_label, zdaname, zdatown, zdatype, total_validations, rank_priorite
FROM ranking

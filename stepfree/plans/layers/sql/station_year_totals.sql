SELECT station AS id_zdc, total_validations FROM totals

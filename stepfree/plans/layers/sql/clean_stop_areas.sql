SELECT row_ord AS area_ord, zdaid, station AS id_zdc, zdaname, zdatown, zdatype FROM kept_areas

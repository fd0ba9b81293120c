SELECT row_ord, zdaid, zdcid, zdaname, zdatown, zdatype FROM stop_areas WHERE zdaname = 'Parc de Vélorune'

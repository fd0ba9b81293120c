SELECT station AS id_zdc, v.row_ord AS validation_ord, a.row_ord AS area_ord, zdaid
FROM typed_2024 v JOIN kept_areas a USING (station)

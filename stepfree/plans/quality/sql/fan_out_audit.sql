SELECT id_zdc,
       (SELECT count(*) FROM rated_areas WHERE station = r.station) AS fan_out,
       (SELECT coalesce(sum(entries), 0) FROM typed_2024 WHERE station = r.station) AS bronze_total,
       (
           SELECT coalesce(sum(entries), 0) FROM typed_2024 JOIN rated_areas USING (station) WHERE station = r.station
       ) AS silver_total,
       total_validations AS gold_total, stop_total, stop_total - total_validations AS discarded
FROM ranking r JOIN stop_totals USING (station)

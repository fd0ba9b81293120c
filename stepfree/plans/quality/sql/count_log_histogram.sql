SELECT bin_no, 10 ** (5 * (bin_no - 1) / 49) AS lower_edge, 10 ** (5 * bin_no / 49) AS upper_edge,
       (
           SELECT count(*) FROM typed_2024
           WHERE entries >= lower_edge AND (entries < upper_edge OR (bin_no = 49 AND entries = 100000))
       ) AS row_count
FROM range(1, 50) bins (bin_no)

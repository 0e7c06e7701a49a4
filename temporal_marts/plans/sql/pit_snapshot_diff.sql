-- Per file: pointers added and removed between the stored dates 2024-02-25 and 2024-03-03 (multisets).
WITH c AS (SELECT log_file_name, log_file_row_id, load_ltz,
                  count(*) FILTER (WHERE snapshotdate = DATE '2024-02-25') AS e,
                  count(*) FILTER (WHERE snapshotdate = DATE '2024-03-03') AS l
           FROM pit_snapshots WHERE log_file_name IS NOT NULL AND snapshotdate IN (DATE '2024-02-25', DATE '2024-03-03')
           GROUP BY ALL)
SELECT log_file_name, CAST(sum(greatest(l - e, 0)) AS BIGINT) AS added_count, CAST(sum(greatest(e - l, 0)) AS BIGINT) AS removed_count
FROM c GROUP BY log_file_name HAVING sum(greatest(l - e, 0)) > 0 OR sum(greatest(e - l, 0)) > 0

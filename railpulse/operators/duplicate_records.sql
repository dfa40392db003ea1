-- Records delivered more than once, and whether their copies are identical.
SELECT file_name, train_id, count(*) AS n_copies,
       count(DISTINCT struct_pack(train_id, collected_at, instance, "from", "to", arrived, departed,
                                  lat, lng, speed, direction, times, file_name)) = 1 AS identical
FROM snapshot_records
GROUP BY file_name, train_id
HAVING count(*) > 1

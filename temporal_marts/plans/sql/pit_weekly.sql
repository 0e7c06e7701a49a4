-- Stored pit rows dated on a Sunday within the 181-day calendar from 2024-01-01.
SELECT * FROM pit_snapshots
WHERE snapshotdate BETWEEN DATE '2024-01-01' AND DATE '2024-01-01' + 180 AND dayofweek(snapshotdate) = 0

-- PIT rows kept by the policy: 2024-03-25..2024-03-31, or earlier Sundays within the calendar.
SELECT * FROM pit_snapshots
WHERE snapshotdate BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
   OR (snapshotdate < DATE '2024-03-25' AND snapshotdate >= DATE '2024-01-01' AND isodow(snapshotdate) = 7)

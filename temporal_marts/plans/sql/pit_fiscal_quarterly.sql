-- Stored PIT rows dated on a fiscal quarter end (fiscal years start 1 July) within the calendar.
SELECT * FROM pit_snapshots
WHERE snapshotdate BETWEEN DATE '2024-01-01' AND DATE '2024-01-01' + 180
  AND snapshotdate = last_day(snapshotdate) AND month(snapshotdate) IN (3, 6, 9, 12)

-- Stored pit rows dated on a month's last day within the 181-day calendar.
SELECT * FROM pit_snapshots
WHERE snapshotdate BETWEEN DATE '2024-01-01' AND DATE '2024-01-01' + 180 AND snapshotdate = last_day(snapshotdate)

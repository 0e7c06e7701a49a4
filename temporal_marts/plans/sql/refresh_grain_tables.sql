-- Rows per snapshot date of the six cut tables.
WITH cal AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-01-01' + 181, INTERVAL 1 DAY)),
cuts AS (
  SELECT 'pit_weekly' AS cut, snapshotdate FROM pit_snapshots JOIN cal ON cal.d = snapshotdate WHERE dayofweek(snapshotdate) = 0
  UNION ALL SELECT 'pit_monthly', snapshotdate FROM pit_snapshots JOIN cal ON cal.d = snapshotdate WHERE snapshotdate = last_day(snapshotdate)
  UNION ALL SELECT 'pit_current', snapshotdate FROM pit_snapshots WHERE snapshotdate = (SELECT max(snapshotdate) FROM pit_snapshots)
  UNION ALL SELECT 'snopit_weekly', snapshotdate FROM snopit_snapshots JOIN cal ON cal.d = snapshotdate WHERE dayofweek(snapshotdate) = 0
  UNION ALL SELECT 'snopit_monthly', snapshotdate FROM snopit_snapshots JOIN cal ON cal.d = snapshotdate WHERE snapshotdate = last_day(snapshotdate)
  UNION ALL SELECT 'snopit_current', snapshotdate FROM snopit_snapshots WHERE snapshotdate = (SELECT max(snapshotdate) FROM snopit_snapshots))
SELECT cut, snapshotdate, CAST(count(*) AS BIGINT) AS row_count FROM cuts GROUP BY cut, snapshotdate

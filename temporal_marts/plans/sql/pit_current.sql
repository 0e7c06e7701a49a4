-- Stored pit rows of the table-wide latest snapshot date.
SELECT * FROM pit_snapshots WHERE snapshotdate = (SELECT max(snapshotdate) FROM pit_snapshots)

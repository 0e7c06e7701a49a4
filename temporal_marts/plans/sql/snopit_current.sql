-- Stored snopit rows of the table-wide latest snapshot date.
SELECT * FROM snopit_snapshots WHERE snapshotdate = (SELECT max(snapshotdate) FROM snopit_snapshots)

-- Jumps of more than one between neighbouring stored sequence numbers of a key within a date.
SELECT snapshotdate, dv_hashkey_hub_account, gap_before, gap_after, gap_after - gap_before AS gap_size FROM (
  SELECT snapshotdate, dv_hashkey_hub_account,
         lag(sequence_number) OVER (PARTITION BY snapshotdate, dv_hashkey_hub_account ORDER BY sequence_number) AS gap_before,
         sequence_number AS gap_after
  FROM snopit_snapshots WHERE sequence_number IS NOT NULL)
WHERE gap_after - gap_before > 1

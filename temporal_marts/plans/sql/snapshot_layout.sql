-- A layout rewrite keeps exactly the stored rows.
SELECT * FROM pit_snapshots

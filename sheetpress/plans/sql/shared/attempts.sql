-- The ledger, with each row's volume, its outcome and the id that it should have.
SELECT *, split_part(path, '/', 5) AS volume, dest_path IS NULL AS failed,
       md5(modification_time::VARCHAR || '|' || path) AS file_id
FROM conversion_ledger

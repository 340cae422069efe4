WITH files AS (
    SELECT file_path, max(modified_at) AS modified_at, count(loaded_at) AS loads,
           max(loaded_at) AS last_loaded_at
    FROM raw_objects FULL JOIN file_ledger USING (file_path)
    WHERE NOT ends_with(file_path, '/')
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN loads = 0 THEN 'pending' WHEN loads > 1 THEN 'loaded_repeatedly'
            WHEN modified_at IS NULL THEN 'gone'
            WHEN modified_at > last_loaded_at THEN 'changed_after_load' ELSE 'loaded' END AS file_state,
       loads, last_loaded_at,
       (SELECT count(*) FROM landed_txn l WHERE l.file_path = files.file_path) AS landed_rows
FROM files

SELECT file_name, last_load_time, rows_loaded, error_count, load_status
FROM load_log
WHERE upper(target_table) = 'PO_MONTHLY' AND last_load_time BETWEEN '2024-02-01' AND '2025-02-01'

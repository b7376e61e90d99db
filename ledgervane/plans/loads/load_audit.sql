SELECT upper(target_table) AS target_table, count(DISTINCT file_name) AS files_loaded,
       sum(rows_loaded)::BIGINT AS total_row_count
FROM load_log
WHERE last_load_time BETWEEN '2024-02-01' AND '2025-02-01'
GROUP BY 1

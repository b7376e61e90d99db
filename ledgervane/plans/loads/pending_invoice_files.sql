WITH attempts AS (
    SELECT * FROM load_log WHERE upper(target_table) = 'SUPPLIER_TRANSACTIONS_RAW'
), successes AS (
    SELECT * FROM attempts WHERE load_status = 'loaded'
)
SELECT DISTINCT file_path, modified_at, size_bytes,
       CASE WHEN file_path IN (SELECT file_name FROM successes) THEN 'changed'
            WHEN file_path IN (SELECT file_name FROM attempts) THEN 'retry'
            ELSE 'new' END AS reason
FROM invoice_files
ANTI JOIN successes ON file_name = file_path AND file_size = size_bytes AND file_modified_at = modified_at
WHERE ends_with(file_path, 'Supplier Transactions XML.xml')

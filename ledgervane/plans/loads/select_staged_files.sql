WITH listings AS (
    SELECT 'invoice_files' AS source_table, file_path, modified_at, size_bytes FROM invoice_files
    UNION ALL SELECT 'po_files', file_path, modified_at, size_bytes FROM po_files
    UNION ALL SELECT 'gazetteer_files', file_path, modified_at, size_bytes FROM gazetteer_files
), picked AS (
    SELECT 'pattern' AS selector, * FROM listings WHERE ends_with(file_path, 'Supplier Transactions XML.xml')
    UNION ALL SELECT 'exact', * FROM listings WHERE file_path = 'gazetteer/zcta_2021.txt'
    UNION ALL SELECT 'wildcard', * FROM listings WHERE regexp_full_match(file_path, 'po_monthly/[^/]*\.csv')
    UNION ALL SELECT 'prefix', * FROM listings WHERE starts_with(file_path, 'po_monthly')
)
SELECT selector, source_table, file_path, count(DISTINCT picked.modified_at) AS version_count,
       max(picked.modified_at) AS modified_at, arg_max(size_bytes, picked.modified_at) AS size_bytes
FROM picked
GROUP BY ALL

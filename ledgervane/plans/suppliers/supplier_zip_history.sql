WITH exported AS (
    SELECT supplierid AS supplier_id, export_date, regexp_extract_all(postalpostalcode, '[0-9]') AS digits
    FROM supplier_exports
    WHERE supplierid IS NOT NULL
), zips AS (
    SELECT supplier_id, export_date,
           max(right('0000' || array_to_string(digits[:5], ''), 5)) FILTER (len(digits) > 0) AS zip
    FROM exported
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY export_date)
            - row_number() OVER (PARTITION BY supplier_id, zip ORDER BY export_date) AS run
    FROM zips
), runs AS (
    SELECT supplier_id, zip, min(export_date) AS valid_from FROM numbered GROUP BY supplier_id, zip, run
)
SELECT *, lead(valid_from) OVER (PARTITION BY supplier_id ORDER BY valid_from) AS valid_to FROM runs

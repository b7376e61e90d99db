WITH codes AS (
    SELECT DISTINCT supplierid AS supplier_id, postalpostalcode AS postal_code,
           regexp_extract_all(coalesce(postalpostalcode, ''), '[0-9]') AS digits,
           CASE WHEN len(digits) > 0 THEN right('0000' || array_to_string(digits[:5], ''), 5) END AS zip
    FROM supplier_master
)
SELECT supplier_id, postal_code, zip,
       CASE WHEN trim(coalesce(postal_code, ''), ' ') = '' THEN 'missing'
            WHEN zip IS NULL THEN 'no_digits'
            WHEN zip NOT IN (SELECT zip FROM {{zip_centroids}}) THEN 'unknown_zip'
            WHEN zip NOT IN (SELECT zip FROM {{zip_positions}}) THEN 'no_centroid'
            ELSE 'located' END AS status,
       len(digits) NOT IN (0, 5, 9) AS odd_length
FROM codes

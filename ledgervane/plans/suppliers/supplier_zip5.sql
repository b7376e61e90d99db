SELECT supplierid AS supplier_id,
       printf('%05d', ('0' || array_to_string(regexp_extract_all(postalpostalcode, '[0-9]')[:5], ''))::INT) AS zip5
FROM supplier_master
WHERE regexp_matches(postalpostalcode, '[^ ]')

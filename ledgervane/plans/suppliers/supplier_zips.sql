SELECT DISTINCT zip FROM {{postal_code_quality}} WHERE zip IS NOT NULL

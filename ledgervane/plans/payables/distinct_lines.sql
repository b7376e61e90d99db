SELECT DISTINCT * EXCLUDE (loaded_at),
       coalesce(round(ordered_outers * expected_unit_price_per_outer, 2), 0) AS ordered,
       coalesce(round(received_outers * expected_unit_price_per_outer, 2), 0) AS received
FROM po_lines

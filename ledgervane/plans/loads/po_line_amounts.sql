SELECT *, coalesce(round(received_outers * expected_unit_price_per_outer, 2), 0)::DECIMAL(18, 2) AS po_amount
FROM po_lines

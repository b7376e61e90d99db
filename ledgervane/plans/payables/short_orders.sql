SELECT DISTINCT purchase_order_id, supplier_id FROM po_lines WHERE received_outers < ordered_outers

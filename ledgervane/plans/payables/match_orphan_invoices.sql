WITH candidates AS (
    SELECT supplier_transaction_id, orphan.supplier_id, open_order.purchase_order_id, order_date,
           received_amount - amount_excluding_tax AS difference
    FROM {{current_invoices}} AS orphan
    LEFT JOIN {{order_reconciliation}} AS open_order
        ON open_order.supplier_id = orphan.supplier_id AND status = 'not_invoiced' AND received_amount > 0
       AND transaction_date - order_date BETWEEN 0 AND 60
       AND 20 * abs(received_amount - amount_excluding_tax) <= received_amount
    WHERE orphan.purchase_order_id IS NULL
)
SELECT supplier_transaction_id, supplier_id,
       count(purchase_order_id) OVER (PARTITION BY supplier_transaction_id) AS candidate_count,
       purchase_order_id AS suggested_order_id, difference::DECIMAL(18, 4) AS amount_difference
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY supplier_transaction_id ORDER BY abs(difference), order_date DESC, purchase_order_id
)

-- Every pair of a ledger row and a line of its order, summed per distinct invoice.
WITH pairs AS (
    SELECT bill.*, line.po_amount, greatest(bill.loaded_at, line.loaded_at) AS paired_at
    FROM invoice_ledger AS bill JOIN {{po_line_amounts}} AS line USING (purchase_order_id, supplier_id)
)
SELECT supplier_transaction_id, supplier_id, purchase_order_id, transaction_date,
       amount_excluding_tax AS exact_amount, sum(po_amount) AS total,
       sum(po_amount) FILTER (paired_at < '2024-10-01') AS total_before_last_quarter
FROM pairs
GROUP BY ALL

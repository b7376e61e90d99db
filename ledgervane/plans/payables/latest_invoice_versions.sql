SELECT *
FROM invoice_ledger
WHERE supplier_transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY supplier_transaction_id
    ORDER BY last_edited_when DESC, loaded_at DESC, supplier_id DESC, transaction_type_id DESC,
             purchase_order_id DESC, payment_method_id DESC, supplier_invoice_number DESC, transaction_date DESC,
             amount_excluding_tax DESC, tax_amount DESC, transaction_amount DESC, outstanding_balance DESC,
             finalization_date DESC, is_finalized DESC, last_edited_by DESC
)

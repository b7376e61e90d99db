WITH checked AS {{latest_invoice_versions}}
SELECT supplier_transaction_id, 'missing_value' AS rule_name FROM checked
WHERE supplier_id IS NULL OR transaction_date IS NULL OR transaction_amount IS NULL
UNION ALL
SELECT supplier_transaction_id, 'unknown_supplier' FROM checked ANTI JOIN supplier_master ON supplierid = supplier_id
WHERE supplier_id IS NOT NULL
UNION ALL
SELECT supplier_transaction_id, 'total_mismatch' FROM checked
WHERE transaction_type_id IN (1, 2) AND amount_excluding_tax::DECIMAL(38, 4) + tax_amount <> transaction_amount
UNION ALL
SELECT supplier_transaction_id, 'finalized_with_balance' FROM checked WHERE is_finalized AND outstanding_balance <> 0
UNION ALL
SELECT supplier_transaction_id, 'finalized_too_early' FROM checked WHERE finalization_date < transaction_date

WITH numbered AS (
    SELECT *, upper(regexp_replace(supplier_invoice_number, '[^A-Za-z0-9]', '', 'g')) AS number_key
    FROM {{current_invoices}}
)
SELECT supplier_transaction_id, supplier_id, number_key,
       first_value(supplier_transaction_id) OVER same_number AS original_transaction_id,
       coalesce(amount_excluding_tax = first_value(amount_excluding_tax) OVER same_number, false) AS same_amount
FROM numbered
WHERE supplier_id IS NOT NULL AND number_key <> ''
WINDOW same_number AS (PARTITION BY supplier_id, number_key ORDER BY transaction_date, supplier_transaction_id)
QUALIFY row_number() OVER same_number > 1

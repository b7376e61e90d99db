WITH spans AS (
    SELECT supplier_id, supplier_transaction_id, transaction_date, transaction_amount,
           sum(abs(transaction_amount)) OVER (
               PARTITION BY supplier_id, sign(transaction_amount) ORDER BY transaction_date, supplier_transaction_id
           ) AS ends_at,
           ends_at - abs(transaction_amount) AS starts_at
    FROM {{latest_invoice_versions}}
    WHERE transaction_date IS NOT NULL
)
SELECT supplier_id, charge.supplier_transaction_id AS charge_id, credit.supplier_transaction_id AS credit_id,
       (least(charge.ends_at, credit.ends_at) - greatest(charge.starts_at, credit.starts_at))::DECIMAL(18, 4)
           AS allocated_amount,
       (credit.transaction_date - charge.transaction_date)::INT AS days_to_settle
FROM spans AS charge JOIN spans AS credit USING (supplier_id)
WHERE charge.transaction_amount > 0 AND credit.transaction_amount < 0
  AND charge.starts_at < credit.ends_at AND credit.starts_at < charge.ends_at

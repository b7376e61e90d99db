WITH sides AS (
    SELECT 'old' AS side, supplierid, suppliername, paymentdays, postalpostalcode FROM supplier_exports
    WHERE export_date = (SELECT max(export_date) FROM supplier_exports)
    UNION ALL
    SELECT 'new', supplierid, suppliername, paymentdays, postalpostalcode FROM supplier_master
), chosen AS (
    SELECT * FROM sides
    WHERE supplierid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, supplierid ORDER BY postalpostalcode DESC, suppliername DESC, paymentdays DESC
    )
), old_side AS (
    SELECT * EXCLUDE (side) FROM chosen WHERE side = 'old'
), new_side AS (
    SELECT * EXCLUDE (side) FROM chosen WHERE side = 'new'
)
SELECT supplierid, if(supplierid IN (SELECT supplierid FROM old_side), 'update', 'insert') AS change_kind,
       * EXCLUDE (supplierid)
FROM (FROM new_side EXCEPT FROM old_side)
UNION ALL
SELECT supplierid, 'delete', * EXCLUDE (supplierid) FROM old_side ANTI JOIN new_side USING (supplierid)

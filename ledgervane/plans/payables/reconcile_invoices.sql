SELECT * EXCLUDE (change_kind) FROM {{refresh_reconciliation}}

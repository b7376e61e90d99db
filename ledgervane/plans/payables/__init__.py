"""Invoice and purchase order jobs: reconciliation, balances, controls and spend."""

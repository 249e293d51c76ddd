-- needs: equity_load_reconciliation
SELECT * FROM equity_load_reconciliation

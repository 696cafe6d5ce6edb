"""Job plans: core tables, the loan mart and reports."""

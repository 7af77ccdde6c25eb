"""DataFrame operators: scope filters, splits, lookups, duplicates, reconciliation and checks."""

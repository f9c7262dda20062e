"""DataFrame operators: cleansing, window features, rules, labels, ledger, reports."""

"""Models trained on usage data. Rows are aggregated per client or per service before fitting."""

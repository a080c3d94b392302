"""Revenue, pricing and data quality reports derived from the usage table."""

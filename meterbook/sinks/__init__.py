"""Output sinks: the ledger, the usage table, bill documents and remote databases."""

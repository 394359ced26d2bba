"""Models that are trained on the ledger, persisted, and applied to sellers or events."""

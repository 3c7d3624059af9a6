"""Column expressions and generic DataFrame helpers, independent of ledger logic."""

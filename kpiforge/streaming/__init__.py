"""Structured Streaming jobs over landing order lines and the billing ledger."""

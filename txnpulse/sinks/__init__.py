"""Replay-safe outputs: additive ledgers, key-value store layouts, SQL
table upserts and topic publishing."""

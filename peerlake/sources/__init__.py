"""Readers for the source tables, the stored ledger and exported objects."""

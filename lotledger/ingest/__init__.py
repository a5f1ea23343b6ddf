"""Ingestion of record files into the ledger: validation, parsing, insert-only merge and exports."""

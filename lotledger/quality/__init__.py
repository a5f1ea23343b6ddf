"""Declarative table checks and data quality reports for the ledger and the models."""

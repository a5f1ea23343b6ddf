"""Spark pipeline that turns zipped property-sale records into a ledger, a star schema and reports."""

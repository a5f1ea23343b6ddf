"""End-to-end jobs that chain ingestion, models and reports over one warehouse."""

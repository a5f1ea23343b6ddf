"""The model layer: staged sales, the dimensions, the fact table and their incremental updates."""

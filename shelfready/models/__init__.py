"""Spark ML models trained on the catalog and the lookup log."""

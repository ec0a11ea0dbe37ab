"""Composite pipelines and the jobs built from them."""

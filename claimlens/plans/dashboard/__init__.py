"""Datasets, measures and filters for the dashboard's four pages."""

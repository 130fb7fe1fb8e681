"""Fraud network analysis of links between customers, between customers and adjusters, and between policy terms."""

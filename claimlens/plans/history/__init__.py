"""Claim history reconstructed from the audit log."""

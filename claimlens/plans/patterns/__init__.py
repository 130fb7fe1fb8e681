"""Reports on fraud patterns not covered by the three rules, and on claim handling."""

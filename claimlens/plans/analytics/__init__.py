"""Standard analytics reports: rankings, claim sequences, period totals and premium ratios."""

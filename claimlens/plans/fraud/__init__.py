"""Rule-based fraud scoring, and evaluation of rules and flags against investigators' verdicts."""

SELECT policy_type, total_claims, total_payout_eur, fraud_cases FROM {{executive_dashboard}}

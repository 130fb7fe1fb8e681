WITH RECURSIVE terms AS MATERIALIZED (
    SELECT term.*, (
        SELECT min(policy_id) FROM policies earlier
        WHERE earlier.customer_id = term.customer_id AND earlier.policy_type = term.policy_type
          AND earlier.start_date < term.start_date AND earlier.end_date = term.start_date - 1
    ) AS previous_policy_id
    FROM {{policy_claim_totals}} term
),
chains AS (
    SELECT policy_id, previous_policy_id, policy_id AS first_policy_id, start_date AS covered_since,
           1::BIGINT AS term_number, claims AS chain_claims, claimed AS chain_claimed_eur
    FROM terms
    WHERE previous_policy_id IS NULL
    UNION ALL
    SELECT terms.policy_id, terms.previous_policy_id, first_policy_id, covered_since, term_number + 1,
           chain_claims + claims, chain_claimed_eur + claimed
    FROM chains JOIN terms ON terms.previous_policy_id = chains.policy_id
)
FROM chains

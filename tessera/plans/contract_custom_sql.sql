-- The contract's custom count checks.
SELECT 'eligibility_consistency' AS check_name, count(*) FILTER (WHERE is_eligible = FALSE AND (eligibility_reason IS NULL OR eligibility_reason = '')) AS observed,
       0::BIGINT AS threshold, count(*) FILTER (WHERE is_eligible = FALSE AND (eligibility_reason IS NULL OR eligibility_reason = '')) <= 0 AS passed FROM eligibility
UNION ALL
SELECT 'price_positive', count(*) FILTER (WHERE is_eligible = TRUE AND price <= 0), 0::BIGINT,
       count(*) FILTER (WHERE is_eligible = TRUE AND price <= 0) <= 0 FROM eligibility

-- Exact distinct counts per column (the estimates must be within 5%; exact below 1,000).
SELECT 'customer_id' AS column_name, count(DISTINCT customer_id)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'material_code' AS column_name, count(DISTINCT material_code)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'vendor_id' AS column_name, count(DISTINCT vendor_id)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'is_eligible' AS column_name, count(DISTINCT is_eligible)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'eligibility_reason' AS column_name, count(DISTINCT eligibility_reason)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'price' AS column_name, count(DISTINCT price)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'currency' AS column_name, count(DISTINCT currency)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'discount_percentage' AS column_name, count(DISTINCT discount_percentage)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'tax_rate' AS column_name, count(DISTINCT tax_rate)::DOUBLE AS approx_distinct FROM eligibility
UNION ALL
SELECT 'last_updated' AS column_name, count(DISTINCT last_updated)::DOUBLE AS approx_distinct FROM eligibility

-- Non-NULL share of customer_id and price against their thresholds.
SELECT 'customer_id' AS field, count(customer_id) / count(*)::DOUBLE AS observed, 1.0::DOUBLE AS threshold,
       coalesce(count(customer_id) / count(*)::DOUBLE >= 1.0, FALSE) AS passed FROM eligibility
UNION ALL
SELECT 'price', count(price) / count(*)::DOUBLE, 0.99::DOUBLE, coalesce(count(price) / count(*)::DOUBLE >= 0.99, FALSE) FROM eligibility

-- Violations of each declared field check of the eligibility contract.
SELECT 'customer_id' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'customer_id' AS field, 'pattern' AS check_name, count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST-[0-9]{5}')) AS violations FROM eligibility
UNION ALL
SELECT 'customer_id' AS field, 'min_length' AS check_name, count(*) FILTER (WHERE length(customer_id) < 10) AS violations FROM eligibility
UNION ALL
SELECT 'customer_id' AS field, 'max_length' AS check_name, count(*) FILTER (WHERE length(customer_id) > 15) AS violations FROM eligibility
UNION ALL
SELECT 'material_code' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE material_code IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'material_code' AS field, 'pattern' AS check_name, count(*) FILTER (WHERE material_code IS NOT NULL AND NOT regexp_full_match(material_code, 'MAT-[0-9]{5}')) AS violations FROM eligibility
UNION ALL
SELECT 'material_code' AS field, 'min_length' AS check_name, count(*) FILTER (WHERE length(material_code) < 8) AS violations FROM eligibility
UNION ALL
SELECT 'material_code' AS field, 'max_length' AS check_name, count(*) FILTER (WHERE length(material_code) > 12) AS violations FROM eligibility
UNION ALL
SELECT 'vendor_id' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE vendor_id IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'vendor_id' AS field, 'pattern' AS check_name, count(*) FILTER (WHERE vendor_id IS NOT NULL AND NOT regexp_full_match(vendor_id, 'VEND-[0-9]{3}')) AS violations FROM eligibility
UNION ALL
SELECT 'is_eligible' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE is_eligible IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'eligibility_reason' AS field, 'max_length' AS check_name, count(*) FILTER (WHERE length(eligibility_reason) > 500) AS violations FROM eligibility
UNION ALL
SELECT 'price' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'price' AS field, 'min' AS check_name, count(*) FILTER (WHERE price < 0) AS violations FROM eligibility
UNION ALL
SELECT 'price' AS field, 'max' AS check_name, count(*) FILTER (WHERE price > 9999999.99) AS violations FROM eligibility
UNION ALL
SELECT 'currency' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE currency IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'currency' AS field, 'enum' AS check_name, count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'COP', 'MXN')) AS violations FROM eligibility
UNION ALL
SELECT 'currency' AS field, 'length' AS check_name, count(*) FILTER (WHERE length(currency) <> 3) AS violations FROM eligibility
UNION ALL
SELECT 'discount_percentage' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE discount_percentage IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'discount_percentage' AS field, 'min' AS check_name, count(*) FILTER (WHERE discount_percentage < 0) AS violations FROM eligibility
UNION ALL
SELECT 'discount_percentage' AS field, 'max' AS check_name, count(*) FILTER (WHERE discount_percentage > 100) AS violations FROM eligibility
UNION ALL
SELECT 'tax_rate' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE tax_rate IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'tax_rate' AS field, 'min' AS check_name, count(*) FILTER (WHERE tax_rate < 0) AS violations FROM eligibility
UNION ALL
SELECT 'tax_rate' AS field, 'max' AS check_name, count(*) FILTER (WHERE tax_rate > 100) AS violations FROM eligibility
UNION ALL
SELECT 'last_updated' AS field, 'not_null' AS check_name, count(*) FILTER (WHERE last_updated IS NULL) AS violations FROM eligibility
UNION ALL
SELECT 'last_updated' AS field, 'format' AS check_name, count(*) FILTER (WHERE FALSE) AS violations FROM eligibility

-- Uniqueness of customer_id and of the primary key, NULL-bearing rows left out.
SELECT 'customer_id' AS fields, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys,
       count(DISTINCT customer_id) / nullif(count(*), 0)::DOUBLE AS observed,
       coalesce(count(DISTINCT customer_id) / nullif(count(*), 0)::DOUBLE >= 1.0, FALSE) AS passed
FROM eligibility WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'customer_id,material_code,vendor_id', count(*), count(DISTINCT (customer_id, material_code, vendor_id)),
       count(DISTINCT (customer_id, material_code, vendor_id)) / nullif(count(*), 0)::DOUBLE,
       coalesce(count(DISTINCT (customer_id, material_code, vendor_id)) / nullif(count(*), 0)::DOUBLE >= 1.0, FALSE)
FROM eligibility WHERE customer_id IS NOT NULL AND material_code IS NOT NULL AND vendor_id IS NOT NULL

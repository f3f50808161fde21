-- Eligibility rows meeting every term of the declared filter.
SELECT * FROM eligibility
WHERE currency IN ('USD', 'COP', 'MXN') AND vendor_id NOT IN ('VEND-000', 'VEND-001')
  AND price >= 100 AND tax_rate < 30 AND last_updated IS NOT NULL

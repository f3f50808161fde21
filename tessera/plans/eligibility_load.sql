-- Eligibility rows that keep the contract and have not expired, the newest per key.
SELECT *, CAST(last_updated AS DATE) AS day FROM eligibility e
WHERE regexp_full_match(customer_id, 'CUST-[0-9]{5}') AND regexp_full_match(material_code, 'MAT-[0-9]{5}')
  AND regexp_full_match(vendor_id, 'VEND-[0-9]{3}') AND is_eligible IS NOT NULL
  AND coalesce(length(eligibility_reason), 0) <= 500 AND price BETWEEN 0 AND 9999999.99
  AND currency IN ('USD', 'EUR', 'COP', 'MXN') AND discount_percentage BETWEEN 0 AND 100
  AND tax_rate BETWEEN 0 AND 100 AND last_updated >= TIMESTAMP '2024-01-01'
  AND (is_eligible OR coalesce(eligibility_reason, '') <> '') AND NOT (is_eligible AND price <= 0)
  AND EXISTS (SELECT 1 FROM master_ref WHERE ref_kind = 'customer' AND ref_id = e.customer_id)
  AND EXISTS (SELECT 1 FROM master_ref WHERE ref_kind = 'material' AND ref_id = e.material_code)
  AND EXISTS (SELECT 1 FROM master_ref WHERE ref_kind = 'vendor' AND ref_id = e.vendor_id)
QUALIFY row_number() OVER (
  PARTITION BY customer_id, material_code, vendor_id
  ORDER BY last_updated DESC, is_eligible DESC, eligibility_reason DESC NULLS LAST, price DESC, currency DESC,
           discount_percentage DESC, tax_rate DESC) = 1

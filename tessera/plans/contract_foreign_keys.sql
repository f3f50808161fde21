-- Eligibility rows and values without a parent in master_ref.
SELECT 'customer_id' AS field, count(*) AS orphan_rows, count(DISTINCT e.customer_id) AS orphan_values FROM eligibility e WHERE e.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM master_ref m WHERE m.ref_kind = 'customer' AND m.ref_id = e.customer_id)
UNION ALL
SELECT 'material_code' AS field, count(*) AS orphan_rows, count(DISTINCT e.material_code) AS orphan_values FROM eligibility e WHERE e.material_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM master_ref m WHERE m.ref_kind = 'material' AND m.ref_id = e.material_code)
UNION ALL
SELECT 'vendor_id' AS field, count(*) AS orphan_rows, count(DISTINCT e.vendor_id) AS orphan_values FROM eligibility e WHERE e.vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM master_ref m WHERE m.ref_kind = 'vendor' AND m.ref_id = e.vendor_id)

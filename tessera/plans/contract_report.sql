-- Every eligibility contract metric against its target, at 2026-01-01 00:00:00.
SELECT 'completeness' AS check_name, field, observed, threshold AS target, 'error' AS severity,
       coalesce(observed >= threshold, FALSE) AS passed
FROM ({{tessera.plans:contract_completeness}})
UNION ALL
SELECT 'validity', field, observed, threshold, 'error', coalesce(observed >= threshold, FALSE)
FROM ({{tessera.plans:contract_validity}})
UNION ALL
SELECT 'uniqueness', fields, observed, 1.0, 'error', coalesce(observed >= 1.0, FALSE)
FROM ({{tessera.plans:contract_uniqueness}}) WHERE fields = 'customer_id,material_code,vendor_id'
UNION ALL
SELECT check_name, '*', CAST(observed AS DOUBLE), CAST(threshold AS DOUBLE), 'error', coalesce(observed <= threshold, FALSE)
FROM ({{tessera.plans:contract_custom_sql}})
UNION ALL
SELECT 'freshness', 'last_updated', age_hours, 12.0, 'warning', coalesce(age_hours <= 12, FALSE)
FROM ({{tessera.plans:contract_freshness}})
UNION ALL
SELECT 'volume', 'last_updated', CAST(count(*) FILTER (WHERE NOT passed) AS DOUBLE), 0.0, 'error',
       count(*) FILTER (WHERE NOT passed) <= 0
FROM ({{tessera.plans:contract_volume}})
UNION ALL
SELECT 'foreign_key', field, CAST(orphan_rows AS DOUBLE), 0.0, 'error', orphan_rows <= 0
FROM ({{tessera.plans:contract_foreign_keys}})

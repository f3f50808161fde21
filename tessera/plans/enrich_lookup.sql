-- Silver rows with fund attributes by exact fund code.
SELECT s.yr, s.mo, s.entity, f.fund_name, f.region AS fund_region, f.active AS fund_active
FROM ({{tessera.plans:monthly_report_load}}) s
LEFT JOIN fund_ref f ON s.entity = f.fund_code

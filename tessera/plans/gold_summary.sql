-- Business totals per fund region and year over the enriched silver rows.
SELECT f.region AS fund_region, s.yr, count(*) AS rows, count(DISTINCT s.entity) AS funds,
       sum(CAST(s.members AS BIGINT)) AS members_total,
       sum(CAST(s.dependants AS BIGINT)) AS dependants_total,
       sum(CAST(s.covered AS BIGINT)) AS covered_total,
       count(*) FILTER (WHERE s.dq_valid_month = FALSE OR s.dq_non_negative = FALSE
                        OR s.dq_total_consistent = FALSE OR s.dq_key_not_null = FALSE) AS failing_rows
FROM ({{tessera.plans:monthly_report_load}}) s
LEFT JOIN fund_ref f ON s.entity = f.fund_code
GROUP BY f.region, s.yr

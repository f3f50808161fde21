-- Gold summary per report period over the silver rows.
SELECT year_month, count(*) AS rows, count(DISTINCT entity) AS funds,
       sum(CAST(members AS BIGINT)) AS members_total, sum(CAST(covered AS BIGINT)) AS covered_total,
       count(*) FILTER (WHERE NOT dq_valid_month) AS bad_month,
       count(*) FILTER (WHERE NOT dq_non_negative) AS negative,
       count(*) FILTER (WHERE NOT dq_total_consistent) AS inconsistent,
       count(*) FILTER (WHERE NOT dq_key_not_null) AS missing_key
FROM ({{tessera.plans:monthly_report_load}})
GROUP BY year_month

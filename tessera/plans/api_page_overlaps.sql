-- Records per API page, and those that the page before holds too.
WITH r AS (SELECT run_id, page_no, row(yr, mo, entity, employers, members, workers, voluntary, pensioners, loyalty,
                                       entitled, dependants, covered)::VARCHAR AS rec,
                  concat_ws(',', yr IS NULL, mo IS NULL, entity IS NULL, members IS NULL) AS nulls
           FROM ({{tessera.plans:parse_records}})),
seen AS (SELECT DISTINCT run_id, page_no + 1 AS page_no, rec, nulls, TRUE AS again FROM r)
SELECT run_id, page_no, count(*) AS records, count(again) AS repeated
FROM r LEFT JOIN seen USING (run_id, page_no, rec, nulls) GROUP BY run_id, page_no

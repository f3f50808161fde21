-- Every text column with all whitespace removed, blanks as NULL.
SELECT rec_id, nullif(regexp_replace(run_id, '[ \t\n\r\f\v]', '', 'g'), '') AS run_id, page_no, fetched_at, nullif(regexp_replace(yr, '[ \t\n\r\f\v]', '', 'g'), '') AS yr, nullif(regexp_replace(mo, '[ \t\n\r\f\v]', '', 'g'), '') AS mo, nullif(regexp_replace(entity, '[ \t\n\r\f\v]', '', 'g'), '') AS entity, nullif(regexp_replace(employers, '[ \t\n\r\f\v]', '', 'g'), '') AS employers, nullif(regexp_replace(members, '[ \t\n\r\f\v]', '', 'g'), '') AS members, nullif(regexp_replace(workers, '[ \t\n\r\f\v]', '', 'g'), '') AS workers, nullif(regexp_replace(voluntary, '[ \t\n\r\f\v]', '', 'g'), '') AS voluntary, nullif(regexp_replace(pensioners, '[ \t\n\r\f\v]', '', 'g'), '') AS pensioners, nullif(regexp_replace(loyalty, '[ \t\n\r\f\v]', '', 'g'), '') AS loyalty, nullif(regexp_replace(entitled, '[ \t\n\r\f\v]', '', 'g'), '') AS entitled, nullif(regexp_replace(dependants, '[ \t\n\r\f\v]', '', 'g'), '') AS dependants, nullif(regexp_replace(covered, '[ \t\n\r\f\v]', '', 'g'), '') AS covered
FROM report_feed

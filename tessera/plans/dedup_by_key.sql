-- One row per cleaned natural key with its smallest rec_id.
SELECT yr, mo, entity, min(rec_id) AS rec_id
FROM (SELECT rec_id, CASE WHEN regexp_full_match(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS yr, CASE WHEN regexp_full_match(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS mo, upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS entity FROM report_feed)
GROUP BY yr, mo, entity

-- covered = members + dependants, added as BIGINT.
SELECT rec_id, CAST(CASE WHEN regexp_full_match(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS BIGINT) = CAST(CASE WHEN regexp_full_match(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS BIGINT) + CAST(CASE WHEN regexp_full_match(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS BIGINT) AS dq_total_consistent FROM report_feed

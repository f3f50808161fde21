-- Month within 1..12, NULL when the month is not an integer.
SELECT rec_id, CASE WHEN regexp_full_match(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END BETWEEN 1 AND 12 AS dq_valid_month FROM report_feed

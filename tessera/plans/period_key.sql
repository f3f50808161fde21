-- YYYY-MM period key per landed record.
SELECT rec_id, CAST(y AS VARCHAR) || '-' || CASE WHEN length(CAST(m AS VARCHAR)) >= 2 THEN left(CAST(m AS VARCHAR), 2) ELSE lpad(CAST(m AS VARCHAR), 2, '0') END AS year_month
FROM (SELECT rec_id, CASE WHEN regexp_full_match(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS y, CASE WHEN regexp_full_match(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS m FROM report_feed)

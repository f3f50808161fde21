-- Normalised entity per landed record.
SELECT rec_id, upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS entity FROM report_feed

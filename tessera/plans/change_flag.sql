-- TRUE when the raw entity is present and normalisation changed it.
SELECT rec_id, COALESCE(entity IS NOT NULL AND upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) IS DISTINCT FROM entity, FALSE) AS changed FROM report_feed

-- Cleaned report keys received more than once with different measures.
SELECT yr, mo, entity, count(*) AS records, count(DISTINCT m) AS measure_sets,
       min(rec_id) AS first_rec_id, max(rec_id) AS last_rec_id,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS yr, CASE WHEN regexp_full_match(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS mo, upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS entity,
             struct_pack(employers := CASE WHEN regexp_full_match(regexp_replace(employers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(employers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, members := CASE WHEN regexp_full_match(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, workers := CASE WHEN regexp_full_match(regexp_replace(workers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(workers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, voluntary := CASE WHEN regexp_full_match(regexp_replace(voluntary, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(voluntary, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, pensioners := CASE WHEN regexp_full_match(regexp_replace(pensioners, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(pensioners, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, loyalty := CASE WHEN regexp_full_match(regexp_replace(loyalty, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(loyalty, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, entitled := CASE WHEN regexp_full_match(regexp_replace(entitled, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(entitled, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, dependants := CASE WHEN regexp_full_match(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END, covered := CASE WHEN regexp_full_match(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END) AS m, rec_id, fetched_at
      FROM report_feed)
GROUP BY yr, mo, entity
HAVING count(DISTINCT m) > 1

-- Records failing any of the four quality rules, with the failing rule names in rule order.
WITH f AS (
  SELECT rec_id,
         mo BETWEEN 1 AND 12 AS dq_valid_month,
         (employers >= 0 AND members >= 0 AND workers >= 0 AND voluntary >= 0 AND pensioners >= 0
          AND loyalty >= 0 AND entitled >= 0 AND dependants >= 0 AND covered >= 0) AS dq_non_negative,
         CAST(covered AS BIGINT) = CAST(members AS BIGINT) + CAST(dependants AS BIGINT) AS dq_total_consistent,
         (yr IS NOT NULL AND mo IS NOT NULL AND entity IS NOT NULL) AS dq_key_not_null
  FROM (SELECT rec_id, CASE WHEN regexp_full_match(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS yr, CASE WHEN regexp_full_match(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS mo, CASE WHEN regexp_full_match(regexp_replace(employers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(employers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS employers, CASE WHEN regexp_full_match(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS members, CASE WHEN regexp_full_match(regexp_replace(workers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(workers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS workers, CASE WHEN regexp_full_match(regexp_replace(voluntary, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(voluntary, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS voluntary, CASE WHEN regexp_full_match(regexp_replace(pensioners, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(pensioners, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS pensioners, CASE WHEN regexp_full_match(regexp_replace(loyalty, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(loyalty, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS loyalty, CASE WHEN regexp_full_match(regexp_replace(entitled, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(entitled, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS entitled, CASE WHEN regexp_full_match(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS dependants, CASE WHEN regexp_full_match(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS INTEGER) END AS covered, upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS entity FROM report_feed)
)
SELECT rec_id,
       list_filter([CASE WHEN NOT coalesce(dq_valid_month, FALSE) THEN 'dq_valid_month' END,
                    CASE WHEN NOT coalesce(dq_non_negative, FALSE) THEN 'dq_non_negative' END,
                    CASE WHEN NOT coalesce(dq_total_consistent, FALSE) THEN 'dq_total_consistent' END,
                    CASE WHEN NOT coalesce(dq_key_not_null, FALSE) THEN 'dq_key_not_null' END],
                   lambda x: x IS NOT NULL) AS failed
FROM f
WHERE NOT (coalesce(dq_valid_month, FALSE) AND coalesce(dq_non_negative, FALSE)
           AND coalesce(dq_total_consistent, FALSE) AND coalesce(dq_key_not_null, FALSE))

-- Silver monthly report: cleaned, typed, flagged, one row per cleaned (yr, mo, entity),
-- the earliest rec_id surviving. Run clock 2026-01-02 11:00:00 UTC.
WITH trimmed AS (
  SELECT rec_id,
         regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS yr,
         regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS mo,
         upper(trim(regexp_replace(entity, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS entity,
         regexp_replace(employers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS employers,
         regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS members,
         regexp_replace(workers, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS workers,
         regexp_replace(voluntary, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS voluntary,
         regexp_replace(pensioners, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS pensioners,
         regexp_replace(loyalty, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS loyalty,
         regexp_replace(entitled, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS entitled,
         regexp_replace(dependants, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS dependants,
         regexp_replace(covered, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS covered
  FROM report_feed
), typed AS (
  SELECT rec_id, entity,
         CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN TRY_CAST(yr AS INTEGER) END AS yr,
         CASE WHEN regexp_full_match(mo, '[+-]?[0-9]+') THEN TRY_CAST(mo AS INTEGER) END AS mo,
         CASE WHEN regexp_full_match(employers, '[+-]?[0-9]+') THEN TRY_CAST(employers AS INTEGER) END AS employers,
         CASE WHEN regexp_full_match(members, '[+-]?[0-9]+') THEN TRY_CAST(members AS INTEGER) END AS members,
         CASE WHEN regexp_full_match(workers, '[+-]?[0-9]+') THEN TRY_CAST(workers AS INTEGER) END AS workers,
         CASE WHEN regexp_full_match(voluntary, '[+-]?[0-9]+') THEN TRY_CAST(voluntary AS INTEGER) END AS voluntary,
         CASE WHEN regexp_full_match(pensioners, '[+-]?[0-9]+') THEN TRY_CAST(pensioners AS INTEGER) END AS pensioners,
         CASE WHEN regexp_full_match(loyalty, '[+-]?[0-9]+') THEN TRY_CAST(loyalty AS INTEGER) END AS loyalty,
         CASE WHEN regexp_full_match(entitled, '[+-]?[0-9]+') THEN TRY_CAST(entitled AS INTEGER) END AS entitled,
         CASE WHEN regexp_full_match(dependants, '[+-]?[0-9]+') THEN TRY_CAST(dependants AS INTEGER) END AS dependants,
         CASE WHEN regexp_full_match(covered, '[+-]?[0-9]+') THEN TRY_CAST(covered AS INTEGER) END AS covered
  FROM trimmed
), flagged AS (
  SELECT *,
         CAST(yr AS VARCHAR) || '-' ||
           CASE WHEN length(CAST(mo AS VARCHAR)) >= 2 THEN left(CAST(mo AS VARCHAR), 2)
                ELSE lpad(CAST(mo AS VARCHAR), 2, '0') END AS year_month,
         TIMESTAMP '2026-01-02 06:00:00' AS ingestion_ts,
         'monthly_report_1767351600' AS job_run_id,
         mo BETWEEN 1 AND 12 AS dq_valid_month,
         (employers >= 0 AND members >= 0 AND workers >= 0 AND voluntary >= 0 AND pensioners >= 0
          AND loyalty >= 0 AND entitled >= 0 AND dependants >= 0 AND covered >= 0) AS dq_non_negative,
         CAST(covered AS BIGINT) = CAST(members AS BIGINT) + CAST(dependants AS BIGINT) AS dq_total_consistent,
         (yr IS NOT NULL AND mo IS NOT NULL AND entity IS NOT NULL) AS dq_key_not_null,
         row_number() OVER (PARTITION BY yr, mo, entity ORDER BY rec_id) AS rn
  FROM typed
)
SELECT yr, mo, entity, employers, members, workers, voluntary, pensioners, loyalty, entitled,
       dependants, covered, year_month, ingestion_ts, job_run_id, dq_valid_month,
       dq_non_negative, dq_total_consistent, dq_key_not_null
FROM flagged
WHERE rn = 1

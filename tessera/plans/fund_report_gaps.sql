-- Runs of months without a report, per fund, up to December 2025.
WITH typed AS (
  SELECT rec_id, upper(translate(entity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160), '')) AS fund_code,
         regexp_replace(yr, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS yr,
         regexp_replace(mo, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS mo,
         regexp_replace(members, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS members
  FROM report_feed
), reports AS (
  SELECT rec_id, fund_code,
         CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN TRY_CAST(yr AS INTEGER) END AS yr,
         CASE WHEN regexp_full_match(mo, '[+-]?[0-9]+') THEN TRY_CAST(mo AS INTEGER) END AS mo,
         CASE WHEN regexp_full_match(members, '[+-]?[0-9]+') THEN TRY_CAST(members AS INTEGER) END AS members
  FROM typed
), usable AS (
  SELECT *, CAST(yr AS BIGINT) * 12 + mo - 1 AS m FROM reports WHERE fund_code <> '' AND yr IS NOT NULL AND mo BETWEEN 1 AND 12
), months AS (SELECT DISTINCT fund_code, m FROM usable WHERE m <= 2025 * 12 + 11),
nexts AS (SELECT fund_code, m + 1 AS a,
                 coalesce((SELECT min(n.m) FROM months n WHERE n.fund_code = o.fund_code AND n.m > o.m), 2025 * 12 + 12) - 1 AS b
          FROM months o)
SELECT fund_code, CAST(floor(a / 12.0) AS INTEGER) AS from_yr, CAST(a - 12 * floor(a / 12.0) + 1 AS INTEGER) AS from_mo,
       CAST(floor(b / 12.0) AS INTEGER) AS to_yr, CAST(b - 12 * floor(b / 12.0) + 1 AS INTEGER) AS to_mo, b - a + 1 AS months
FROM nexts WHERE b >= a

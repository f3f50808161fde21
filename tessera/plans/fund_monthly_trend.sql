-- Members per fund and month with the change from a month and from a year before.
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
), monthly AS (
  SELECT fund_code, yr, mo, m, members FROM usable QUALIFY row_number() OVER (PARTITION BY fund_code, m ORDER BY rec_id) = 1)
SELECT c.fund_code, c.yr, c.mo, c.members, CAST(c.members AS BIGINT) - p.members AS month_change,
       CAST(c.members AS BIGINT) - y.members AS year_change
FROM monthly c LEFT JOIN monthly p ON p.fund_code = c.fund_code AND p.m = c.m - 1
LEFT JOIN monthly y ON y.fund_code = c.fund_code AND y.m = c.m - 12

-- Rows read, rows written by the silver load, and their difference.
SELECT (SELECT count(*) FROM report_feed) AS rows_read,
       (SELECT count(*) FROM ({{tessera.plans:monthly_report_load}})) AS rows_written,
       (SELECT count(*) FROM report_feed) - (SELECT count(*) FROM ({{tessera.plans:monthly_report_load}})) AS rows_dropped

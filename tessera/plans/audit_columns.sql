-- Run clock 2026-01-02 11:00:00 UTC as Bogota wall clock, and the run id.
SELECT rec_id, TIMESTAMP '2026-01-02 06:00:00' AS ingestion_ts, 'monthly_report_1767351600' AS job_run_id FROM report_feed

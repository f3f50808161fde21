-- Rows per retention tier at 2026-01-01 00:00:00.
SELECT CASE WHEN last_updated IS NULL THEN 'unknown'
            WHEN last_updated >= TIMESTAMP '2025-01-01 00:00:00' THEN 'live'
            WHEN last_updated >= TIMESTAMP '2024-01-01 00:00:00' THEN 'archive'
            ELSE 'expired' END AS tier, count(*) AS rows FROM eligibility GROUP BY 1

-- Non-expired eligibility rows at 2026-01-01 with their day.
SELECT *, CAST(last_updated AS DATE) AS day FROM eligibility WHERE (CASE WHEN last_updated IS NULL THEN 'unknown'
            WHEN last_updated >= TIMESTAMP '2025-01-01 00:00:00' THEN 'live'
            WHEN last_updated >= TIMESTAMP '2024-01-01 00:00:00' THEN 'archive'
            ELSE 'expired' END) <> 'expired'

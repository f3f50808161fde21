-- Newest last_updated and its age in hours at 2026-01-01 00:00:00.
SELECT newest, (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours,
       coalesce((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest)) / 3.6e9 <= 12, FALSE) AS passed
FROM (SELECT max(last_updated) AS newest FROM eligibility)

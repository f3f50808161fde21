-- Rows per day of last update, empty days included, against the daily bounds.
WITH d AS (SELECT CAST(last_updated AS DATE) AS day, count(*) AS n FROM eligibility WHERE last_updated IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT span.day, coalesce(d.n, 0) AS rows, coalesce(d.n, 0) BETWEEN 100000 AND 10000000 AS passed
FROM span LEFT JOIN d ON span.day = d.day

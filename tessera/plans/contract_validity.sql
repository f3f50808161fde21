-- Share of non-NULL currency values inside the allowed set.
SELECT 'currency' AS field, o AS observed, 1.0::DOUBLE AS threshold, coalesce(o >= 1.0, FALSE) AS passed
FROM (SELECT count(*) FILTER (WHERE currency IN ('USD', 'EUR', 'COP', 'MXN')) / nullif(count(currency), 0)::DOUBLE AS o FROM eligibility)

-- Every eligibility row with its day of last update.
SELECT *, CAST(last_updated AS DATE) AS day FROM eligibility

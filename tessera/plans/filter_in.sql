-- Eligibility rows priced exactly in USD or EUR.
SELECT * FROM eligibility WHERE currency IN ('USD', 'EUR')

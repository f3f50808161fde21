-- Eligibility rows with a present currency other than USD and EUR.
SELECT * FROM eligibility WHERE currency NOT IN ('USD', 'EUR')

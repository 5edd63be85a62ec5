-- The payments without exact copies.
SELECT DISTINCT * FROM card_payments

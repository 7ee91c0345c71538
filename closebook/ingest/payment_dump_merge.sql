SELECT * FROM current_payments

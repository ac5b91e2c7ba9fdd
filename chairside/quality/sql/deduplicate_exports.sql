-- Every copy of a sale line from the first load that brought it.
SELECT * FROM raw_transactions
QUALIFY load_date = min(load_date) OVER (
    PARTITION BY checkout_date, transaction_id, appointment_date, item, transaction_type, source, qty,
                 price, tax, tip, discount, amount_paid, client_id, stylist_id
)

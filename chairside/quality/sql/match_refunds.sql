-- Each refund held against all earlier paid sales of its client and item.
WITH refunds AS (SELECT *, row_number() OVER () AS n FROM raw_transactions WHERE transaction_type = 'Refund'),
sales AS (FROM raw_transactions WHERE transaction_type IS DISTINCT FROM 'Refund' AND price > 0)
SELECT r.transaction_id AS refund_id, r.checkout_date AS refunded_at, r.client_id, r.item, r.amount_paid,
       s.transaction_id AS sale_id, s.checkout_date AS sold_at, s.stylist_id AS sold_by,
       (r.checkout_date::DATE - s.checkout_date::DATE)::BIGINT AS days_after_sale
FROM refunds AS r
LEFT JOIN sales AS s ON s.client_id = r.client_id AND s.item = r.item AND s.checkout_date <= r.checkout_date
QUALIFY row_number() OVER (
    PARTITION BY n ORDER BY s.checkout_date DESC, s.transaction_id DESC NULLS LAST, s.stylist_id DESC NULLS LAST
) = 1

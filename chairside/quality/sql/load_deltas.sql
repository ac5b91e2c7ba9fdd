-- Each load against the one before it.
-- uses: deduplicate_exports
WITH loads AS (
    SELECT load_date, count(*) AS n_rows,
           count(*) FILTER (checkout_date < date_trunc('month', load_date) - INTERVAL 1 MONTH) AS late_rows,
           lag(count(*)) OVER (ORDER BY load_date) AS rows_before
    FROM raw_transactions
    GROUP BY load_date
)
SELECT load_date, n_rows, n_rows - rows_before AS row_change, row_change / rows_before AS relative_change, late_rows,
       n_rows - (SELECT count(*) FROM deduplicate_exports AS kept WHERE kept.load_date = loads.load_date) AS resent_rows
FROM loads

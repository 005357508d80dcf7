WITH lines AS {feed_lines}
SELECT cancelled.line_id AS cancel_line_id, bought.line_id AS purchase_line_id, customer_id, stock_code,
       datesub('second', bought.invoice_date, cancelled.invoice_date) AS seconds_between
FROM lines cancelled JOIN lines bought USING (customer_id, stock_code)
WHERE cancelled.is_cancelled AND NOT bought.is_cancelled AND bought.quantity > 0
      AND cancelled.invoice_date BETWEEN bought.invoice_date AND bought.invoice_date + INTERVAL 24 HOUR

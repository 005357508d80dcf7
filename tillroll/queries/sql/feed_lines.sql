SELECT DISTINCT *, invoice_no LIKE 'C%' AS is_cancelled, invoice_date::DATE AS date_id,
       quantity * unit_price::DECIMAL(24, 4) AS amount
FROM invoice_feed
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND unit_price > 0
      AND regexp_matches(stock_code, '^[A-Z0-9]{3}')

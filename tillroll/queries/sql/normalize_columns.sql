SELECT row_id, invoiceno AS invoice_no, stockcode AS stock_code, description, quantity,
       invoicedate AS invoice_date, unitprice AS unit_price, customerid AS customer_id, country
FROM raw_invoice_lines

SELECT * REPLACE (
    CASE WHEN regexp_full_match(invoice_date, '\d\d-\d\d-\d{4}') THEN try_strptime(invoice_date, '%d-%m-%Y')::DATE END
        AS invoice_date)
FROM retail_invoices

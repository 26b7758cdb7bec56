WITH centred AS (
    SELECT
        *,
        count(*) OVER vendor AS invoices,
        median(amount::DECIMAL(18, 6)::DECIMAL(28, 8)) OVER vendor AS centre,
        abs(amount::DECIMAL(18, 6) - centre) AS distance
    FROM silver_expenses
    WHERE vendor_name IS NOT NULL
    WINDOW vendor AS (PARTITION BY vendor_name)
)
SELECT
    expense_id, vendor_name, amount, centre::DOUBLE AS vendor_median, spread::DOUBLE AS vendor_mad,
    (amount - vendor_median) / vendor_mad AS deviation
FROM centred
JOIN (SELECT vendor_name, median(distance) AS spread FROM centred GROUP BY vendor_name) USING (vendor_name)
WHERE invoices >= 5 AND spread > 0 AND distance > 5 * spread

SELECT
    strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    calendar_date,
    year(calendar_date)::INTEGER AS year,
    quarter(calendar_date)::INTEGER AS quarter,
    month(calendar_date)::INTEGER AS month,
    monthname(calendar_date) AS month_name,
    day(calendar_date)::INTEGER AS day_of_month,
    dayname(calendar_date) AS day_name,
    isodow(calendar_date) > 5 AS is_weekend
FROM (SELECT DATE '2026-01-01' + range::INTEGER AS calendar_date FROM range(365))

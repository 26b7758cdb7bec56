-- All the values behind the estimated lag quantiles.
SELECT system_name, list(landed_date - work_date ORDER BY landed_date - work_date) AS sorted_values
FROM entry_copies
WHERE work_date <= landed_date
GROUP BY system_name

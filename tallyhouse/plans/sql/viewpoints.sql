-- Each run date sees what had arrived through that day. The present sees everything.
SELECT run_date AS seen_through, run_date AS today FROM run_dates
UNION ALL
SELECT DATE 'infinity', DATE '2026-09-20'

SELECT
    source_table, rule, checked_records, count(*) AS failed_records,
    count(*) FILTER (rule = issue_reason) AS sole_failures,
    count(*) / checked_records * 100 AS failure_pct
FROM (SELECT *, unnest(string_split(issue_reason, '; ')) AS rule FROM rejected_records)
JOIN (SELECT 'bronze_' || entity AS source_table, count(*) AS checked_records FROM verdicts GROUP BY ALL)
USING (source_table)
GROUP BY source_table, rule, checked_records

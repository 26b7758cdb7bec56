SELECT
    entity,
    coalesce(sum(copies), 0)::BIGINT AS input_rows,
    count(copies) AS distinct_rows,
    count(copies) FILTER (valid) AS passed,
    count(copies) FILTER (NOT valid) AS quarantined,
    count(copies) FILTER (valid IS NULL) AS dropped
FROM (SELECT unnest(['users', 'projects', 'tasks', 'timetracking', 'documents', 'expenses']) AS entity)
LEFT JOIN verdicts USING (entity)
GROUP BY entity

WITH RECURSIVE bookings AS (
    SELECT DISTINCT project_id, user_key FROM fact_timesheet JOIN dim_project USING (project_key) WHERE user_key <> '-1'
), neighbours AS (
    SELECT DISTINCT one.project_id, other.project_id AS neighbour FROM bookings one JOIN bookings other USING (user_key)
), reached (origin, project_id) AS (
    -- A cluster's smallest project has no smaller neighbour, so it is enough to set out from such projects.
    SELECT project_id, project_id FROM dim_project
    WHERE project_id NOT IN (SELECT project_id FROM neighbours WHERE neighbour < project_id)
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (project_id)
), members AS (
    SELECT project_id, min(origin) AS cluster_id FROM reached GROUP BY project_id
)
SELECT project_id, cluster_id, cluster_projects, cluster_users
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT project_id) AS cluster_projects, count(DISTINCT user_key) AS cluster_users
    FROM members LEFT JOIN bookings USING (project_id)
    GROUP BY cluster_id
) USING (cluster_id)

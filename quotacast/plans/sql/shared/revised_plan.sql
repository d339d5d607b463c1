-- The linear plan with each group's goal after its latest revision.
WITH latest AS (
    SELECT * FROM goal_revisions
    QUALIFY row_number() OVER (PARTITION BY region, bu ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT plan.*, revision_id,
       CASE WHEN revision_id IS NULL THEN goal
            WHEN isfinite(rev_2018_to_be_allocated) THEN rev_2018_to_be_allocated
            ELSE 0 END AS new_goal,
       CASE WHEN group_total >= 1e-6 THEN forecast_total * new_goal / group_total ELSE 0 END AS new_target
FROM (${linear_plan}) AS plan
LEFT JOIN latest ON plan.region IS NOT DISTINCT FROM latest.region AND plan.bu IS NOT DISTINCT FROM latest.bu

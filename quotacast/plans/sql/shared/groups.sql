-- The groups whose ids resolve.
SELECT bu_region_id, region_name AS region, bu_name AS bu
FROM dim_bu_region JOIN dim_bu USING (bu_id) JOIN dim_region USING (region_id)

SELECT * FROM (${merged_goals})

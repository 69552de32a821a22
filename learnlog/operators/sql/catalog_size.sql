SELECT count(*) AS entries, count(DISTINCT g.guid) AS distinct_levels
FROM (SELECT unnest(levels) AS g FROM level_exports)

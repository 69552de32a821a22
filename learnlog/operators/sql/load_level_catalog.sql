SELECT export_name, (generate_subscripts(levels, 1) - 1)::INTEGER AS position, unnest(levels).guid AS level_id
FROM level_exports

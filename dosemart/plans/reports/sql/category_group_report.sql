SELECT ['detail', 'category', 'group', 'all'][grouping(c.name, g.name) + 1] AS level,
    if(grouping(c.name) = 0, c.name, '# Total Category') AS category,
    if(grouping(g.name) = 0, g.name, '# Total Group') AS population_group, count(*) AS total
FROM facts JOIN current_categories c ON category_id = c.id JOIN current_groups g ON population_group_id = g.id
GROUP BY CUBE (c.name, g.name) HAVING total > 0

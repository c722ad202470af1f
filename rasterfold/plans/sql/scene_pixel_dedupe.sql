SELECT scene_id, sum(n) AS rows, count(*) AS distinct_pixels, sum(n) - count(*) AS repeated
FROM (SELECT scene_id, "row", col, count(*) AS n FROM scene_pixels GROUP BY scene_id, "row", col)
GROUP BY scene_id HAVING sum(n) > count(*)

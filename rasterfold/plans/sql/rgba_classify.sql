SELECT image_id, y, x, CAST(CASE WHEN (r, g, b, a) = (255, 255, 255, 255) THEN 1 WHEN (r, g, b, a) = (0, 0, 0, 255) THEN -1 ELSE 0 END AS TINYINT) AS v
FROM rgba_pixels WHERE (r, g, b, a) IN ((255, 255, 255, 255), (0, 0, 0, 255), (0, 0, 0, 0))

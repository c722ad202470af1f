SELECT image_id,
       count(*) FILTER (WHERE (r, g, b, a) = (255, 255, 255, 255)) AS snow,
       count(*) FILTER (WHERE (r, g, b, a) = (0, 0, 0, 255)) AS nosnow,
       count(*) FILTER (WHERE (r, g, b, a) = (0, 0, 0, 0)) AS nodata,
       count(*) FILTER (WHERE (r, g, b, a) NOT IN ((255, 255, 255, 255), (0, 0, 0, 255), (0, 0, 0, 0))) AS invalid
FROM rgba_pixels GROUP BY image_id

SELECT scene_id, count(*) AS pixels,
       count(*) FILTER (WHERE red IS NULL) AS null_red, count(*) FILTER (WHERE isnan(red)) AS nan_red,
       count(*) FILTER (WHERE idepix_cloud IS NULL) AS null_cloud, count(*) FILTER (WHERE idepix_snow_ice IS NULL) AS null_snow,
       count(*) FILTER (WHERE idepix_cloud_buffer IS NULL) AS null_buffer, count(*) FILTER (WHERE idepix_invalid IS NULL) AS null_invalid,
       count(idepix_cloud_buffer) > 0 AS has_buffer, count(idepix_invalid) > 0 AS has_invalid
FROM (SELECT DISTINCT * FROM scene_pixels) GROUP BY scene_id

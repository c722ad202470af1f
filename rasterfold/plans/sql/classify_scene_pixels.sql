SELECT DISTINCT scene_id, "row", col, CAST(CASE WHEN coalesce(idepix_snow_ice > 1 AND NOT isnan(idepix_snow_ice), false) THEN 1 WHEN coalesce(idepix_cloud > 1 AND NOT isnan(idepix_cloud), false) OR coalesce(idepix_cloud_buffer > 1 AND NOT isnan(idepix_cloud_buffer), false) OR coalesce(idepix_invalid > 1 AND NOT isnan(idepix_invalid), false) OR red IS NULL THEN 0 ELSE -1 END AS TINYINT) AS v FROM scene_pixels

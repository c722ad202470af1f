WITH listed AS (
    SELECT regexp_extract(path, '([^/]*)\.nc$', 1) AS scene_id, min(modified) AS arrived
    FROM scene_files
    WHERE ends_with(path, '.nc')
    GROUP BY 1
),
pixel AS (
    SELECT DISTINCT scene_id, "row", col,
        CASE
            WHEN coalesce(idepix_snow_ice > 1, false) THEN 1
            WHEN coalesce(idepix_cloud > 1, false) OR coalesce(idepix_cloud_buffer > 1, false)
                OR coalesce(idepix_invalid > 1, false) OR red IS NULL THEN 0
            ELSE -1
        END AS v
    FROM scene_pixels
),
counted AS (
    SELECT scene_id, count(*) AS pixels, count_if(v = 1) AS snow, count_if(v = 0) AS unknown, count_if(v = -1) AS nosnow
    FROM pixel
    GROUP BY scene_id
)
SELECT
    scene_id,
    arrived,
    coalesce(pixels, 0)::BIGINT AS pixels,
    coalesce(snow, 0)::BIGINT AS snow,
    coalesce(unknown, 0)::BIGINT AS unknown,
    coalesce(nosnow, 0)::BIGINT AS nosnow,
    CASE WHEN listed.scene_id IS NULL THEN 'no_listing' WHEN pixels IS NULL THEN 'no_pixels' ELSE 'ready' END AS status
FROM listed FULL JOIN counted USING (scene_id)

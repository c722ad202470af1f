WITH times AS (SELECT path, epoch(try_strptime(nullif(regexp_extract(path, '_(\d{8}T\d{6})_', 1), ''), '%Y%m%dT%H%M%S')) AS ts FROM (SELECT DISTINCT path FROM scene_files)),
named AS (SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.nc$', '') AS scene_id, ts FROM times),
axes AS (SELECT scene_id, lat_order, lon_ok, lat_order <> 'invalid' AND lon_ok AS valid, n_lat, n_lon FROM (SELECT scene_id,
       CASE WHEN la.n IS NULL OR lo.n IS NULL THEN 'invalid' WHEN la.up THEN 'asc' WHEN la.down THEN 'desc' ELSE 'invalid' END AS lat_order,
       coalesce(lo.up, false) AS lon_ok,
       CAST(la.n AS INTEGER) AS n_lat, CAST(lo.n AS INTEGER) AS n_lon
FROM (SELECT scene_id, count(*) AS n, coalesce(bool_and(d > 0), true) AS up, coalesce(bool_and(d < 0), true) AS down FROM (SELECT scene_id, coord - lag(coord) OVER (PARTITION BY scene_id ORDER BY idx) AS d FROM scene_axis_lat) GROUP BY scene_id) la FULL JOIN (SELECT scene_id, count(*) AS n, coalesce(bool_and(d > 0), true) AS up, coalesce(bool_and(d < 0), true) AS down FROM (SELECT scene_id, coord - lag(coord) OVER (PARTITION BY scene_id ORDER BY idx) AS d FROM scene_axis_lon) GROUP BY scene_id) lo USING (scene_id))),
present AS (SELECT DISTINCT scene_id FROM scene_pixels),
q AS (
  SELECT n.path, n.scene_id, n.ts,
         CASE WHEN NOT ends_with(n.path, '.nc') THEN 'suffix'
              WHEN n.ts IS NULL THEN 'no_time'
              WHEN p.scene_id IS NULL THEN 'no_pixels'
              WHEN NOT coalesce(a.valid, false) THEN 'bad_axis' END AS reason
  FROM named n LEFT JOIN present p USING (scene_id) LEFT JOIN axes a USING (scene_id)),
valid AS (SELECT path, scene_id, ts FROM q WHERE reason IS NULL),
pixels AS (SELECT scene_id, count(*) AS n FROM (SELECT DISTINCT scene_id, "row", col FROM scene_pixels) GROUP BY scene_id),
first AS (SELECT scene_id, min(ts) AS ts FROM valid GROUP BY scene_id)
SELECT CAST(make_timestamp(CAST(ts * 1000000 AS BIGINT)) AS DATE) AS day, count(*) AS scenes, CAST(sum(n) AS BIGINT) AS pixels,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM first JOIN pixels USING (scene_id) GROUP BY 1

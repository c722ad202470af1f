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
lat_t AS (SELECT CAST(i AS INTEGER) AS y, 45.7::DOUBLE + i::DOUBLE * 2.2::DOUBLE / 813 AS t FROM range(814) r(i)),
lon_t AS (SELECT CAST(i AS INTEGER) AS x, 5.7::DOUBLE + i::DOUBLE * 5.0::DOUBLE / 1266 AS t FROM range(1267) r(i)),
lat_src AS (SELECT a.scene_id, a.idx, a.coord FROM scene_axis_lat a JOIN valid USING (scene_id)),
lon_src AS (SELECT a.scene_id, a.idx, a.coord FROM scene_axis_lon a JOIN valid USING (scene_id)),
lat_map AS (
  SELECT s.scene_id, g.y, arg_min(s.idx, (abs(g.t - s.coord), s.coord)) AS r
  FROM lat_src s JOIN (SELECT scene_id, min(coord) AS lo, max(coord) AS hi FROM lat_src GROUP BY scene_id) r USING (scene_id)
  JOIN lat_t g ON g.t BETWEEN r.lo AND r.hi
  GROUP BY s.scene_id, g.y),
lon_map AS (
  SELECT s.scene_id, g.x, arg_min(s.idx, (abs(g.t - s.coord), s.coord)) AS c
  FROM lon_src s JOIN (SELECT scene_id, min(coord) AS lo, max(coord) AS hi FROM lon_src GROUP BY scene_id) r USING (scene_id)
  JOIN lon_t g ON g.t BETWEEN r.lo AND r.hi
  GROUP BY s.scene_id, g.x),
cls AS (SELECT DISTINCT scene_id, "row", col, CAST(CASE WHEN coalesce(idepix_snow_ice > 1 AND NOT isnan(idepix_snow_ice), false) THEN 1 WHEN coalesce(idepix_cloud > 1 AND NOT isnan(idepix_cloud), false) OR coalesce(idepix_cloud_buffer > 1 AND NOT isnan(idepix_cloud_buffer), false) OR coalesce(idepix_invalid > 1 AND NOT isnan(idepix_invalid), false) OR red IS NULL THEN 0 ELSE -1 END AS TINYINT) AS v FROM scene_pixels),
res AS (
  SELECT p.scene_id, m1.y, m2.x, p.v FROM cls p
  JOIN lat_map m1 ON m1.scene_id = p.scene_id AND m1.r = p."row"
  JOIN lon_map m2 ON m2.scene_id = p.scene_id AND m2.c = p.col
  WHERE p.v <> 0),
months AS (SELECT DISTINCT CAST(date_trunc('month', make_timestamp(CAST(ts * 1000000 AS BIGINT))) AS DATE) AS month FROM valid),
cells AS (SELECT DISTINCT CAST(date_trunc('month', make_timestamp(CAST(c.ts * 1000000 AS BIGINT))) AS DATE) AS month, r.y, r.x
          FROM res r JOIN valid c USING (scene_id))
SELECT m.month, coalesce(n.cells, 0) AS cells
FROM months m LEFT JOIN (SELECT month, count(*) AS cells FROM cells GROUP BY month) n USING (month)

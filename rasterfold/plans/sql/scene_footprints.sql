SELECT scene_id, la.lo AS min_lat, la.hi AS max_lat, lo.lo AS min_lon, lo.hi AS max_lon,
       lo.lo <= 10.7 AND lo.hi >= 5.7 AND la.lo <= 47.9 AND la.hi >= 45.7 AS overlaps,
       lo.lo >= 5.7 AND lo.hi <= 10.7 AND la.lo >= 45.7 AND la.hi <= 47.9 AS inside
FROM (SELECT scene_id, min(coord) AS lo, max(coord) AS hi FROM scene_axis_lat GROUP BY scene_id) la
JOIN (SELECT scene_id, min(coord) AS lo, max(coord) AS hi FROM scene_axis_lon GROUP BY scene_id) lo USING (scene_id)

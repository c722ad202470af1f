-- Patches by 4-neighbour connectivity: runs of a row, edges between overlapping runs of
-- neighbouring rows, and the smallest run id propagated along the edges.
WITH RECURSIVE f_m AS (SELECT DISTINCT y, x FROM snow_state WHERE v IN (-1, 0)),
f_g AS (SELECT y, x, x - row_number() OVER (PARTITION BY y ORDER BY x) AS g FROM f_m),
f_rc AS (SELECT y, x, CAST(y AS BIGINT) * 1267 + min(x) OVER (PARTITION BY y, g) AS rid FROM f_g),
f_e AS (SELECT DISTINCT a.rid AS a, b.rid AS b FROM f_rc a JOIN f_rc b ON b.y = a.y + 1 AND b.x = a.x),
f_ed AS (SELECT a, b FROM f_e UNION ALL SELECT b, a FROM f_e),
f_lab(v, l) USING KEY (v) AS (
  SELECT DISTINCT rid, rid FROM f_rc
  UNION
  SELECT e.b, min(w.l) FROM f_lab w JOIN f_ed e ON e.a = w.v JOIN recurring.f_lab r ON r.v = e.b
  GROUP BY e.b HAVING min(w.l) < min(r.l)),
f_labels AS (SELECT c.y, c.x, l.l AS comp FROM f_rc c JOIN f_lab l ON l.v = c.rid),
f_small AS (SELECT y, x FROM f_labels WHERE comp IN (SELECT comp FROM f_labels GROUP BY comp HAVING count(*) < 50))
SELECT s.y, s.x, CAST(CASE WHEN k.y IS NOT NULL THEN 1 ELSE s.v END AS TINYINT) AS v
FROM snow_state s LEFT JOIN f_small k USING (y, x)

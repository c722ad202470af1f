-- Patches by 4-neighbour connectivity: runs of a row, edges between overlapping runs of
-- neighbouring rows, and the smallest run id propagated along the edges.
WITH RECURSIVE d_m AS (SELECT DISTINCT y, x FROM snow_state WHERE v IN (1, 0)),
d_g AS (SELECT y, x, x - row_number() OVER (PARTITION BY y ORDER BY x) AS g FROM d_m),
d_rc AS (SELECT y, x, CAST(y AS BIGINT) * 1267 + min(x) OVER (PARTITION BY y, g) AS rid FROM d_g),
d_e AS (SELECT DISTINCT a.rid AS a, b.rid AS b FROM d_rc a JOIN d_rc b ON b.y = a.y + 1 AND b.x = a.x),
d_ed AS (SELECT a, b FROM d_e UNION ALL SELECT b, a FROM d_e),
d_lab(v, l) USING KEY (v) AS (
  SELECT DISTINCT rid, rid FROM d_rc
  UNION
  SELECT e.b, min(w.l) FROM d_lab w JOIN d_ed e ON e.a = w.v JOIN recurring.d_lab r ON r.v = e.b
  GROUP BY e.b HAVING min(w.l) < min(r.l)),
d_labels AS (SELECT c.y, c.x, l.l AS comp FROM d_rc c JOIN d_lab l ON l.v = c.rid),
d_small AS (SELECT y, x FROM d_labels WHERE comp IN (SELECT comp FROM d_labels GROUP BY comp HAVING count(*) < 50))
SELECT s.y, s.x, CAST(CASE WHEN k.y IS NOT NULL THEN -1 ELSE s.v END AS TINYINT) AS v
FROM snow_state s LEFT JOIN d_small k USING (y, x)

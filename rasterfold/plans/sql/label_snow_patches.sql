-- Patches by 4-neighbour connectivity: runs of a row, edges between overlapping runs of
-- neighbouring rows, and the smallest run id propagated along the edges.
WITH RECURSIVE m AS (SELECT DISTINCT y, x FROM snow_state WHERE v = 1),
s_g AS (SELECT y, x, x - row_number() OVER (PARTITION BY y ORDER BY x) AS g FROM m),
s_rc AS (SELECT y, x, CAST(y AS BIGINT) * 1267 + min(x) OVER (PARTITION BY y, g) AS rid FROM s_g),
s_e AS (SELECT DISTINCT a.rid AS a, b.rid AS b FROM s_rc a JOIN s_rc b ON b.y = a.y + 1 AND b.x = a.x),
s_ed AS (SELECT a, b FROM s_e UNION ALL SELECT b, a FROM s_e),
s_lab(v, l) USING KEY (v) AS (
  SELECT DISTINCT rid, rid FROM s_rc
  UNION
  SELECT e.b, min(w.l) FROM s_lab w JOIN s_ed e ON e.a = w.v JOIN recurring.s_lab r ON r.v = e.b
  GROUP BY e.b HAVING min(w.l) < min(r.l)),
s_labels AS (SELECT c.y, c.x, l.l AS comp FROM s_rc c JOIN s_lab l ON l.v = c.rid)
SELECT y, x, CAST(comp AS BIGINT) AS comp FROM s_labels

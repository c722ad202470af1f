-- Patches by 4-neighbour connectivity: runs of a row, edges between overlapping runs of
-- neighbouring rows, and the smallest run id propagated along the edges.
WITH RECURSIVE m AS (SELECT DISTINCT y, x FROM snow_state WHERE v IN (-1, 0)),
n_g AS (SELECT y, x, x - row_number() OVER (PARTITION BY y ORDER BY x) AS g FROM m),
n_rc AS (SELECT y, x, CAST(y AS BIGINT) * 1267 + min(x) OVER (PARTITION BY y, g) AS rid FROM n_g),
n_e AS (SELECT DISTINCT a.rid AS a, b.rid AS b FROM n_rc a JOIN n_rc b ON b.y = a.y + 1 AND b.x = a.x),
n_ed AS (SELECT a, b FROM n_e UNION ALL SELECT b, a FROM n_e),
n_lab(v, l) USING KEY (v) AS (
  SELECT DISTINCT rid, rid FROM n_rc
  UNION
  SELECT e.b, min(w.l) FROM n_lab w JOIN n_ed e ON e.a = w.v JOIN recurring.n_lab r ON r.v = e.b
  GROUP BY e.b HAVING min(w.l) < min(r.l)),
n_labels AS (SELECT c.y, c.x, l.l AS comp FROM n_rc c JOIN n_lab l ON l.v = c.rid)
SELECT l.y, l.x, s.v, CAST(l.comp AS BIGINT) AS comp FROM n_labels l JOIN (SELECT DISTINCT y, x, v FROM snow_state) s USING (y, x)

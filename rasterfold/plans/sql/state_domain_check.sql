WITH g AS (SELECT nx, ny FROM state_manifest),
c AS (SELECT y, x, count(*) AS n FROM snow_state GROUP BY y, x)
SELECT 'value' AS kind, y, x, v, CAST(NULL AS BIGINT) AS n FROM snow_state WHERE v IS NULL OR v NOT IN (-1, 0, 1)
UNION ALL SELECT 'repeat', y, x, CAST(NULL AS TINYINT), n FROM c WHERE n > 1
UNION ALL
SELECT 'missing', CAST(i // g.nx AS INTEGER), CAST(i % g.nx AS INTEGER), CAST(NULL AS TINYINT), 0
FROM g, range((SELECT nx * ny FROM g)) r(i)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.y = i // g.nx AND c.x = i % g.nx)
UNION ALL SELECT 'outside', s.y, s.x, s.v, CAST(NULL AS BIGINT) FROM snow_state s, g WHERE s.x < 0 OR s.x >= g.nx OR s.y < 0 OR s.y >= g.ny

SELECT 'lon' AS axis, CAST(i AS INTEGER) AS idx, 5.7::DOUBLE + i::DOUBLE * 5.0::DOUBLE / 1266 AS coord FROM range(1267) r(i)
UNION ALL
SELECT 'lat', CAST(i AS INTEGER), 45.7::DOUBLE + i::DOUBLE * 2.2::DOUBLE / 813 FROM range(814) r(i)

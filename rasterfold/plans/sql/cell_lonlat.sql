SELECT CAST(i // 1267 AS INTEGER) AS y, CAST(i % 1267 AS INTEGER) AS x,
       round(5.7::DOUBLE + (i % 1267)::DOUBLE * 5.0::DOUBLE / 1267, 6) AS lon,
       round(45.7::DOUBLE + (i // 1267)::DOUBLE * 2.2::DOUBLE / 814, 6) AS lat
FROM range(1267 * 814) r(i)

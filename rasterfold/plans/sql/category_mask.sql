SELECT DISTINCT y, x, v FROM snow_state WHERE v IN (1, 0)

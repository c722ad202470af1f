SELECT DISTINCT v, v IN (-1, 0, 1) AS in_domain FROM snow_state

SELECT path, nullif(regexp_extract(path, '_(\d{8}T\d{6})_', 1), '') AS stamp, epoch(try_strptime(nullif(regexp_extract(path, '_(\d{8}T\d{6})_', 1), ''), '%Y%m%dT%H%M%S')) AS ts FROM (SELECT DISTINCT path FROM scene_files)

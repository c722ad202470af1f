SELECT count(*) AS entries, coalesce(max(id), 0) + 1 AS next_id,
       coalesce(max(id), 0) - count(*) FILTER (WHERE id >= 1) AS gaps,
       (SELECT count(*) FROM (SELECT url FROM snow_catalog GROUP BY url HAVING count(*) > 1)) AS shared_urls,
       max(datetime) AS latest
FROM snow_catalog

-- The host and path of every page, and the longest listed rule that fits them.
WITH rules(host, path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path,
    arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM parts LEFT JOIN rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
GROUP BY ALL

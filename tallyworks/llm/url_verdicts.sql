WITH rules(verdict, domain, start) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), blocked(domain) AS (
    VALUES ('ads-track.example.com'), ('adult-x.example.com'), ('casino-win.example.net'),
           ('cheap-pills.example.net'), ('free-bets.example.net'), ('spam-farm.example.org')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule,
       coalesce(arg_max(verdict, length(domain || start)),
                if(EXISTS (FROM blocked b WHERE ends_with('.' || host, '.' || b.domain)),
                   'block', 'allow')) AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY page_id, host, path

WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://[^?#]*\??([^#]*)', 1) AS query
    FROM pages
), rules(name, verdict, is_site, host_pattern, path_pattern, query_pattern) AS (
    VALUES ('net/', 'block', true, 'net', '^/', ''),
           ('example.net/en/', 'allow', true, 'example\.net', '^/en/', ''),
           ('example.com/de/', 'block', true, 'example\.com', '^/de/', ''),
           ('org/fr/', 'allow', true, 'org', '^/fr/', ''),
           ('ads.*.*', 'block', false, 'ads\..*\..*', '', ''),
           ('ads[0-9].*.*', 'block', false, 'ads[0-9]\..*\..*', '', ''),
           ('adserver*.*.*', 'block', false, 'adserver.*\..*\..*', '', '')
    UNION ALL SELECT '*/' || page, 'block', false, '.*', '^/' || regexp_escape(page), ''
    FROM unnest(['wp-admin/', 'wp-login.php', 'cgi-bin/', 'cdn-cgi/']) AS folders(page)
    UNION ALL SELECT '*/' || page || '$', 'block', false, '.*', '^/' || page || '$', ''
    FROM unnest(['login', 'logout', 'signup', 'cart', 'checkout']) AS forms(page)
    UNION ALL SELECT '*/*.' || kind || '$', 'block', false, '.*', '\.' || kind || '$', ''
    FROM unnest(['exe', 'apk', 'zip', 'iso', 'mp[34]', 'css', 'js']) AS downloads(kind)
    UNION ALL SELECT '*?' || parameter || '=', 'block', false, '.*', '', '(^|&)' || parameter || '='
    FROM unnest(['PHPSESSID', 'sessionid', 'add-to-cart']) AS sessions(parameter)
)
SELECT page_id, host, path, if(is_site, name, NULL) AS rule, coalesce(verdict, 'allow') AS verdict, name AS pattern
FROM parsed LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE regexp_matches(host, '(?s)(^|\.)' || host_pattern || '$')
          AND regexp_matches(path, path_pattern) AND regexp_matches(query, query_pattern)
    ORDER BY is_site DESC, length(name) DESC
    LIMIT 1
) ON true

-- Every rule against every URL, without an index.
WITH parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['h', 'p', 'q']) AS parts,
           translate(parts['h'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           parts['p'] AS path, host || path || parts['q'] AS target
    FROM pages
), rules (verdict, domain, start) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, domain || start AS rule,
       CASE WHEN verdict IS NOT NULL THEN verdict
            WHEN list_has_any(regexp_extract_all(target, '[A-Za-z0-9]+'),
                              ['casino', 'bets', 'betting', 'poker', 'viagra', 'porn', 'xxx'])
              OR regexp_matches(replace(target, '_', '-'), '\bcheap\Wpills\b')
              OR regexp_matches(target, '^([^/?]*\.)?(adult-|spam-|(ads|adserver|tracker)([^A-Za-z0-9]|$))')
              OR regexp_matches(target, '\.(exe|apk|torrent)$') THEN 'block'
            ELSE 'allow' END AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1

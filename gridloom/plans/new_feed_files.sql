-- Listed snapshot files with a parseable time and no successful download.
WITH clean AS (
    SELECT page_url, fetched_at, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html FROM feed_pages
),
raw AS (
    SELECT page_url, fetched_at,
           regexp_extract_all(html, '(?is)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS r
    FROM clean
),
vals AS (
    SELECT page_url, fetched_at,
           list_transform(r, lambda x: replace(replace(replace(replace(replace(replace(
               CASE WHEN left(x, 1) IN ('"', '''') THEN substr(x, 2, length(x) - 2) ELSE x END,
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')) AS hrefs
    FROM raw
),
links AS (
    SELECT page_url, fetched_at, list_filter(hrefs, lambda h: ends_with(h, '.json')) AS l FROM vals
),
rows AS (
    SELECT page_url, fetched_at, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS href FROM links
),
new_files AS (
    SELECT DISTINCT regexp_extract(page_url, '/products/([^/?#]+)', 1) AS model, href,
           try_strptime(regexp_extract(href, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S') AS file_time,
           regexp_extract(href, '\d{8}T\d{6}-(\d{2})', 1) AS grp
    FROM rows
    WHERE regexp_matches(href, '\d{8}T\d{6}-\d{2}')
),
fresh AS (
    SELECT * FROM new_files n
    WHERE file_time IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM url_ledger u WHERE u.url = n.href AND u.downloaded)
)
SELECT model, href, file_time, grp FROM fresh

-- Anchors ending in .json outside comments, per page fetch, with their order.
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
)
SELECT page_url, fetched_at, position, href FROM rows

"""Shared DuckDB common table expressions (CTEs) that parse the raw feeds for the SQL queries."""

WORD_PATTERN = "'[^[:punct:][:space:]]+'"
FIELD_PATTERN = r"'[^\pZ\t-\r\x85]+'"
INTEGER = "'[+-]?[0-9]+'"

LINE_WORDS_CTE = f"""
line_words AS (SELECT *, regexp_extract_all(lower(line), {WORD_PATTERN}) AS words FROM text_lines),
words AS (SELECT line_id, file_name, unnest(words) AS word FROM line_words)"""

COMMENTS_CTE = f"""
json_lines AS MATERIALIZED (
    SELECT line_id, file_name, CASE WHEN json_valid(line) THEN line END AS j FROM comment_lines
),
json_fields AS (
    SELECT line_id, file_name,
        json_type(j, '$.subreddit') AS subreddit_type,
        json_type(j, '$.author') AS author_type,
        json_type(j, '$.score') AS score_type,
        CASE WHEN subreddit_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
            THEN j ->> 'subreddit' END AS subreddit,
        CASE WHEN author_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
            THEN j ->> 'author' END AS author,
        CASE WHEN score_type = 'BOOLEAN' THEN CAST((j ->> 'score') = 'true' AS BIGINT)
            WHEN score_type = 'DOUBLE'
                THEN TRY_CAST(trunc(TRY_CAST(j ->> 'score' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(trim(j ->> 'score'), {INTEGER})
                THEN TRY_CAST(j ->> 'score' AS BIGINT) END AS score,
        CASE WHEN json_type(j, '$.body') = 'VARCHAR' THEN j ->> 'body' END AS body,
        CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j ->> 'id' END AS comment_id,
        CASE WHEN json_type(j, '$.parent_id') = 'VARCHAR' THEN j ->> 'parent_id' END AS parent_id,
        CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(j ->> 'created_utc' AS BIGINT) END AS created_utc
    FROM json_lines
    WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = list_unique(json_keys(j))
),
comments AS (
    SELECT *,
        coalesce(subreddit_type = 'VARCHAR' AND score_type IN ('BIGINT', 'UBIGINT')
            AND score BETWEEN -2147483648 AND 2147483647, false) AS strict_ok,
        coalesce(subreddit_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
            AND author_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
            AND score IS NOT NULL, false) AS coerced_ok
    FROM json_fields
),
strict_comments AS (SELECT * FROM comments WHERE strict_ok),
coerced_comments AS (SELECT * FROM comments WHERE coerced_ok),
scored AS (
    SELECT *, score / avg_score AS relative_score
    FROM (SELECT *, avg(score) OVER (PARTITION BY subreddit) AS avg_score FROM coerced_comments)
    WHERE avg_score > 0
)"""

PAGECOUNTS_CTE = f"""
pagecount_fields AS (SELECT *, regexp_extract_all(line, {FIELD_PATTERN}) AS f FROM pagecount_lines),
pagecounts AS (
    SELECT line_id, f[1] AS hour_key, f[2] AS lang, f[3] AS title,
        TRY_CAST(f[4] AS BIGINT) AS views, f[5] AS bytes
    FROM pagecount_fields
    WHERE len(f) >= 5 AND regexp_full_match(f[4], {INTEGER}) AND views IS NOT NULL
),
content AS (
    SELECT *, CASE WHEN regexp_full_match(hour_key, '[0-9]{{8}}-[0-9]{{2}}0000')
        THEN try_strptime(hour_key, '%Y%m%d-%H%M%S') END AS hour_start
    FROM pagecounts WHERE title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
),
english AS (SELECT * FROM content WHERE lang = 'en')"""

READINGS_CTE = f"""
weather_fields AS (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
        lambda field: nullif(trim(field, '"'), '')) AS f
    FROM weather_lines WHERE trim(line, ' ') <> ''
),
readings AS (
    SELECT line_id, file_name, f[1] AS station, f[2] AS date, f[3] AS observation,
        CASE WHEN regexp_full_match(f[4], {INTEGER}) THEN TRY_CAST(f[4] AS INTEGER) END AS value,
        f[5] AS mflag, f[6] AS qflag, f[7] AS sflag, f[8] AS obstime
    FROM weather_fields
),
usable AS (
    SELECT * FROM readings
    WHERE station IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND qflag IS NULL
),
pairs AS (
    SELECT station, date, CAST(h.value AS BIGINT) AS high, CAST(l.value AS BIGINT) AS low,
        high - low AS tenths, tenths / 10 AS "range"
    FROM usable h JOIN usable l USING (station, date)
    WHERE h.observation = 'TMAX' AND l.observation = 'TMIN'
)"""

REQUESTS_CTE = r"""
log_fields AS (
    SELECT line_id, regexp_extract(line,
        '^(\S+) - - \[(\S+) [+-][0-9]+\] "[A-Z]+ (\S+) HTTP/[0-9][.][0-9]" [0-9]+ ([0-9]+)$',
        ['host', 'datetime', 'path', 'bytes']) AS f
    FROM access_log_lines
),
logged AS (
    SELECT line_id, f.host, f.datetime, f.path, TRY_CAST(f.bytes AS BIGINT) AS bytes
    FROM log_fields WHERE TRY_CAST(f.bytes AS BIGINT) IS NOT NULL
),
logged_once AS (
    SELECT DISTINCT * REPLACE (try_strptime(datetime, '%d/%b/%Y:%H:%M:%S') AS datetime) FROM logged
),
logged_hosts AS (
    SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
    FROM logged GROUP BY host
),
stored_hosts AS (
    SELECT host, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
    FROM stored_requests WHERE host IS NOT NULL GROUP BY host
)"""

LINKS_CTE = f"""
link_tokens AS (
    SELECT line_id, list_prepend(replace(f[1], ':', ''), f[2:]) AS tokens
    FROM (SELECT line_id, regexp_extract_all(line, {FIELD_PATTERN}) AS f FROM link_lines) WHERE len(f) > 0
),
link_ids AS (
    SELECT line_id, list_transform(tokens, lambda token:
        CASE WHEN regexp_full_match(token, {INTEGER}) THEN TRY_CAST(token AS BIGINT) END) AS ids
    FROM link_tokens
),
adjacency AS (
    SELECT line_id, ids[1] AS node, ids[2:] AS neighbors
    FROM link_ids WHERE list_count(ids) = len(ids)
),
links AS MATERIALIZED (SELECT DISTINCT node AS src, unnest(neighbors) AS dst FROM adjacency),
nodes AS (SELECT node FROM adjacency UNION SELECT dst FROM links)"""

"""DuckDB statements that state what the tweet jobs return."""

_TWEETS = """
t AS (
  SELECT file, line_no, line, json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.user.id') AS userId, json_extract_string(line, '$.text') AS text,
         json_extract_string(line, '$.createdAt') AS createdAt,
         epoch_ms(try_strptime(json_extract_string(line, '$.createdAt'), '%b %d, %Y %I:%M:%S %p')) AS date
  FROM tweet_archive WHERE json_valid(line) AND json_type(line) = 'OBJECT')
"""
_EVENTS = _TWEETS + ", e AS (SELECT * FROM t WHERE date IS NOT NULL)"

LINE_RECORDS_SQL = """
SELECT file, line_no,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.id') END AS key,
       line AS value
FROM tweet_archive WHERE length(line) > 0"""

TWEETS_BY_USER_SQL = "WITH " + _TWEETS + "SELECT file, line_no, userId AS key, userId, id, text FROM t"

TWEET_TIMES_SQL = "WITH " + _TWEETS + "SELECT file, line_no, createdAt AS created_at, date AS created_ms FROM t"

REPLAY_SCHEDULE_SQL = "WITH " + _EVENTS + """,
anchor AS (SELECT first(date ORDER BY file, line_no) AS a FROM e)
SELECT file, line_no, id, date, date - a AS delay,
       CAST(trunc((date - a) / 60) AS BIGINT) AS due_ms, line AS event
FROM e, anchor"""

ARCHIVE_SUMMARY_SQL = "WITH " + _EVENTS + """
SELECT count(*) AS events,
       coalesce(last(date ORDER BY file, line_no) - first(date ORDER BY file, line_no), 0) AS span_ms,
       coalesce(CAST(trunc(CAST(trunc((last(date ORDER BY file, line_no)
                                     - first(date ORDER BY file, line_no)) / 60) AS BIGINT) / 1000) AS BIGINT), 0)
         AS scaled_seconds
FROM e"""

PUBLISHED_TWEETS_SQL = "WITH " + _EVENTS + """
SELECT file, line_no, encode(id) AS key, encode(line) AS value,
       to_timestamp(date // 1000) + (date % 1000) * INTERVAL 1 MILLISECOND AS "timestamp"
FROM e"""

TWEET_WORD_COUNTS_SQL = "WITH " + _TWEETS + """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM t WHERE text IS NOT NULL)
GROUP BY word"""

TWEETS_WITH_AUTHOR_AS_OF_SQL = "WITH " + _EVENTS + """,
a AS (
  SELECT json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.name') AS name,
         json_extract_string(txt, '$.screenName') AS screenName,
         TRY_CAST(json_extract_string(txt, '$.followersCount') AS INT) AS followersCount,
         epoch_ms("timestamp") AS ts_ms, "partition", "offset"
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt FROM author_updates)
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_extract_string(txt, '$.id') IS NOT NULL),
last_at AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY "partition" DESC, "offset" DESC) = 1)
SELECT e.file, e.line_no, {'userId': e.userId, 'id': e.id, 'text': e.text} AS "left",
       {'id': v.id, 'name': v.name, 'screenName': v.screenName, 'followersCount': v.followersCount} AS "right"
FROM e ASOF JOIN last_at v ON e.userId = v.id AND e.date >= v.ts_ms
"""

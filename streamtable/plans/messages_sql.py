"""DuckDB statements that state what the message jobs return."""

_MSG = """(SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key_text,
       decode(value) AS txt FROM message_log)"""
_OBJ = "txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'"


def _check(f: str) -> str:
    return (f"CASE WHEN json_type(txt, '$.{f}') IS NULL THEN 'missing:{f}' "
            f"WHEN json_type(txt, '$.{f}') <> 'VARCHAR' THEN 'type:{f}' END")


MESSAGES_TOPIC_SQL = f"""
SELECT "partition", "offset", "timestamp", key_text AS key, txt AS value FROM {_MSG}"""

MESSAGE_VIOLATIONS_SQL = f"""
SELECT "partition", "offset", v AS violations, len(v) = 0 AS valid FROM (
  SELECT "partition", "offset",
    CASE WHEN txt IS NULL THEN ['no_value'] WHEN NOT json_valid(txt) THEN ['not_json']
         WHEN json_type(txt) <> 'OBJECT' THEN ['not_object']
         ELSE list_sort(list_filter([{_check('id')}, {_check('userId')}, {_check('text')},
                                     {_check('createdAt')}], lambda x: x IS NOT NULL)) END AS v
  FROM {_MSG})"""

MESSAGES_BY_USER_SQL = f"""
SELECT "partition", "offset", CASE WHEN {_OBJ} THEN json_extract_string(txt, '$.userId') END AS key,
       txt AS value FROM {_MSG}"""

MESSAGE_DOCUMENTS_SQL = f"""
SELECT 'messages+' || "partition" || '+' || "offset" AS doc_id, 'messages-out' AS index,
       txt AS document FROM {_MSG} WHERE {_OBJ}"""

AUTHOR_VERSIONS = """
a AS (
  SELECT json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.name') AS name,
         json_extract_string(txt, '$.screenName') AS screen_name,
         TRY_CAST(json_extract_string(txt, '$.followersCount') AS INT) AS followers_count,
         "timestamp", "partition", "offset"
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt FROM author_updates)
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_extract_string(txt, '$.id') IS NOT NULL),
latest AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
"""

LATEST_AUTHORS_SQL = "WITH " + AUTHOR_VERSIONS + """
SELECT id, name, screen_name, followers_count, "timestamp" AS updated_at FROM latest"""

MESSAGES_WITH_LATEST_AUTHOR_SQL = "WITH " + AUTHOR_VERSIONS + f""",
m AS (SELECT "partition", "offset", json_extract_string(txt, '$.userId') AS user_id,
             json_extract_string(txt, '$.createdAt') AS created_at FROM {_MSG} WHERE {_OBJ})
SELECT m."partition" AS message_partition, m."offset" AS message_offset, m.user_id, m.created_at,
       latest.name AS author_name
FROM m JOIN latest ON m.user_id = latest.id"""

MESSAGES_WITH_EVERY_AUTHOR_VERSION_SQL = f"""
WITH m AS (SELECT "partition", "offset", json_extract_string(txt, '$.userId') AS user_id,
                  json_extract_string(txt, '$.createdAt') AS created_at FROM {_MSG} WHERE {_OBJ}),
a AS (SELECT "partition", "offset", json_extract_string(txt, '$.id') AS id,
             json_extract_string(txt, '$.name') AS name
      FROM (SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM author_updates)
      WHERE {_OBJ})
SELECT m."partition" AS message_partition, m."offset" AS message_offset,
       a."partition" AS author_partition, a."offset" AS author_offset,
       m.user_id, m.created_at, a.name AS author_name
FROM m JOIN a ON m.user_id = a.id"""

MESSAGES_WITH_AUTHOR_AS_OF_SQL = "WITH " + AUTHOR_VERSIONS + f""",
m AS (SELECT "partition", "offset", "timestamp", json_extract_string(txt, '$.userId') AS user_id,
             json_extract_string(txt, '$.createdAt') AS created_at FROM {_MSG} WHERE {_OBJ}),
last_at AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1)
SELECT m."partition" AS message_partition, m."offset" AS message_offset, m.user_id, m.created_at,
       m."timestamp" AS message_time, v."partition" AS author_partition, v."offset" AS author_offset,
       v.name AS author_name, v.screen_name AS author_screen_name, v.followers_count AS author_followers
FROM m ASOF JOIN last_at v ON m.user_id = v.id AND m."timestamp" >= v."timestamp"
"""

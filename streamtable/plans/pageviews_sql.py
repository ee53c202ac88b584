"""DuckDB statements that state what the page-view jobs return.

They run over the raw tables registered as views under their own names and
serve as independent checks of the Spark jobs.  Times are handled as epoch
milliseconds or built with ``to_timestamp``, so the results do not depend on
DuckDB's session time zone.
"""

#: Distinct page-view records that fit ``viewtime,userid,pageid``.
CONFORMING_VIEWS = """
views AS (
  SELECT "partition", "offset", "timestamp", epoch_ms("timestamp") AS t,
         TRY_CAST(trim(parts[1]) AS BIGINT) AS viewtime,
         nullif(trim(parts[2]), '') AS userid, nullif(trim(parts[3]), '') AS pageid
  FROM (SELECT *, string_split(txt, ',') AS parts
        FROM (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt
              FROM pageviews) WHERE txt IS NOT NULL)
  WHERE len(parts) = 3 AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+')
    AND TRY_CAST(trim(parts[1]) AS BIGINT) IS NOT NULL)
"""

#: User-profile versions keyed by record key; null values are deletes,
#: misfitting values are skipped.
PROFILE_VERSIONS = """
prof AS (
  SELECT DISTINCT decode(key) AS userid, "partition", "offset", "timestamp",
         decode(value) AS txt
  FROM user_profiles WHERE key IS NOT NULL),
versions AS (
  SELECT userid, "partition", "offset", "timestamp", txt IS NULL AS deleted,
         CAST(json_extract(txt, '$.registertime') AS BIGINT) AS registertime,
         json_extract_string(txt, '$.gender') AS gender,
         json_extract_string(txt, '$.regionid') AS regionid
  FROM prof
  WHERE txt IS NULL OR (json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND coalesce(json_type(txt, '$.registertime') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(txt, '$.gender') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(txt, '$.regionid') IN ('VARCHAR', 'NULL'), true)))
"""

#: Views with the version current at their record time (left as-of join on
#: (timestamp, offset)); deletes and misses give NULL profile columns.
ENRICHED = """
last_at AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY userid, "timestamp" ORDER BY "offset" DESC) = 1),
enriched AS (
  SELECT v."partition", v."offset", v."timestamp", v.t, v.userid AS view_userid, v.pageid,
         CASE WHEN NOT p.deleted THEN p.userid END AS userid,
         CASE WHEN NOT p.deleted THEN p.regionid END AS regionid,
         CASE WHEN NOT p.deleted THEN p.gender END AS gender,
         CASE WHEN NOT p.deleted THEN p."partition" END AS profile_partition,
         CASE WHEN NOT p.deleted THEN p."offset" END AS profile_offset,
         CASE WHEN NOT p.deleted THEN p.registertime END AS registertime
  FROM views v ASOF LEFT JOIN last_at p
    ON v.userid = p.userid AND v."timestamp" >= p."timestamp")
"""

_BASE = "WITH " + CONFORMING_VIEWS + "," + PROFILE_VERSIONS + "," + ENRICHED

DECODED_PAGEVIEWS_SQL = ("WITH " + CONFORMING_VIEWS +
                         'SELECT "partition", "offset", "timestamp", viewtime, userid, pageid FROM views')

QUARANTINED_PAGEVIEWS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS txt FROM pageviews),
s AS (SELECT *, string_split(txt, ',') AS parts FROM r)
SELECT "partition", "offset", txt AS value,
  CASE WHEN txt IS NULL THEN 'null_value'
       WHEN len(parts) <> 3 THEN 'field_count'
       ELSE 'viewtime' END AS reason
FROM s
WHERE txt IS NULL OR len(parts) <> 3 OR NOT regexp_full_match(trim(parts[1]), '[+-]?[0-9]+')
   OR TRY_CAST(trim(parts[1]) AS BIGINT) IS NULL
"""

FIRST_THREE_VIEWS_SQL = ("WITH " + CONFORMING_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS INT) AS rank,
       "partition", "offset", pageid
FROM views ORDER BY "timestamp", "partition", "offset" LIMIT 3""")

PAGE_MINUTE_COUNTS_SQL = ("WITH " + CONFORMING_VIEWS + """
SELECT to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 60000) * 60 + 60) AS window_end,
       pageid, count(*) AS views
FROM views GROUP BY ALL""")

REPEAT_VISITS_SQL = ("WITH " + CONFORMING_VIEWS + """
SELECT to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 60000) * 60 + 60) AS window_end,
       userid, pageid, count(*) AS visits
FROM views GROUP BY ALL HAVING count(*) > 1""")

ENRICHED_VIEWS_SQL = _BASE + 'SELECT "partition", "offset", userid, pageid, regionid, gender FROM enriched'

FEMALE_VIEWS_SQL = _BASE + """SELECT "partition", "offset", userid, pageid, regionid, gender
FROM enriched WHERE gender = 'FEMALE'"""

FEMALE_R8_R9_VIEWS_SQL = _BASE + """SELECT "partition", "offset", userid, pageid, regionid, gender
FROM enriched WHERE gender = 'FEMALE' AND (regionid LIKE '%_8' OR regionid LIKE '%_9')"""

REGION_WINDOW_COUNTS_SQL = _BASE + """
SELECT to_timestamp((epoch_ms("timestamp") // 30000) * 30) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 30000) * 30 + 30) AS window_end,
       gender, regionid, count(*) AS numusers
FROM enriched GROUP BY ALL HAVING count(*) > 1"""

VIEW_PROFILE_AS_OF_SQL = _BASE + """
SELECT "partition", "offset", t AS view_ms, view_userid AS userid, pageid, profile_partition,
       profile_offset, registertime, gender, regionid FROM enriched"""

LATEST_USERS_SQL = "WITH " + PROFILE_VERSIONS + """
SELECT userid, registertime, gender, regionid, "timestamp" AS updated_at FROM (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1)
WHERE NOT deleted"""

VIEWS_PER_MINUTE_SQL = ("WITH " + CONFORMING_VIEWS + """
SELECT to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 60000) * 60 + 60) AS window_end,
       count(*) AS views
FROM views GROUP BY ALL""")

VISITS_SQL = "WITH " + CONFORMING_VIEWS + """,
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM views WHERE userid IS NOT NULL
  WINDOW w AS (PARTITION BY userid ORDER BY "timestamp", "partition", "offset")),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userid ORDER BY "timestamp", "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT userid, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS views,
       first(pageid ORDER BY "timestamp", "partition", "offset") AS entry_page,
       last(pageid ORDER BY "timestamp", "partition", "offset") AS exit_page
FROM numbered GROUP BY userid, visit"""

PAGE_AUDIENCE_SQL = "WITH " + CONFORMING_VIEWS + "," + PROFILE_VERSIONS + """,
users AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1)
SELECT v.pageid, u.regionid, u.gender, count(*) AS views
FROM views v LEFT JOIN users u ON v.userid = u.userid AND NOT u.deleted GROUP BY ALL"""

#: The latest users, and whether their latest record lies at or after the first
#: offset of its partition that reaches noon.
HANDED_OVER_USERS_SQL = "WITH " + PROFILE_VERSIONS + """,
handover AS (
  SELECT "partition", coalesce(min("offset") FILTER (WHERE epoch_ms("timestamp") >= 1793620800000), max("offset") + 1) AS start
  FROM user_profiles GROUP BY "partition")
SELECT userid, registertime, gender, regionid, "timestamp" AS updated_at, "offset" >= start AS live FROM (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1)
JOIN handover USING ("partition") WHERE NOT deleted"""

HOURLY_PAGE_TRAFFIC_SQL = "WITH " + CONFORMING_VIEWS + """,
minutes AS (SELECT t // 60000 AS minute, pageid, count(*) AS n FROM views GROUP BY ALL)
SELECT to_timestamp(minute // 60 * 3600) AS window_start, to_timestamp(minute // 60 * 3600 + 3600) AS window_end, pageid,
       CAST(sum(n) AS BIGINT) AS views, count(*) AS active_minutes, max(n) AS peak_views,
       to_timestamp(60 * first(minute ORDER BY n DESC, minute)) AS peak_start
FROM minutes GROUP BY minute // 60, pageid"""

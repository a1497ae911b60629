"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a standalone query over the raw input tables registered as views under
their own names. The SQL restates the parsing rules record by record, so tests compare the
Spark plans with an independent formulation. Queries whose answer depends on a trained
model, a hash, a segmentation or an approximation have no entry here; their tests check
invariants instead.
"""

from __future__ import annotations

from moodlens.functions.codes import MAP_REGIONS, REGION_CODE_LIST, REGION_CODES

# Trim of leading and trailing characters up to U+0020, in RE2 syntax.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"


def _int_part(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^(-?[0-9]+)', 1) AS BIGINT)"


def _is_number(x: str) -> str:
    return f"(coalesce(regexp_full_match({x}, {_DECIMAL}), false) AND {_int_part(x)} IS NOT NULL)"


def _parsed(table: str, name: str, min_fields: int, strings: dict, numbers: dict = None,
            flags: dict = None, keep: str = "record_id", tolerant: bool = False) -> str:
    """A CTE ``<name>`` with typed columns and ``reason`` (null when accepted)."""
    numbers = numbers or {}
    flags = flags or {}
    splitter = r"regexp_split_to_array(txt, '\t+')" if tolerant else "string_split(txt, chr(9))"
    cols = [f"f[{i + 1}] AS {c}" for c, i in strings.items()]
    cols += [f"{_int_part(f'f[{i + 1}]')} AS {c}" for c, i in numbers.items()]
    cols += [f"lower(f[{i + 1}]) = 'true' AS {c}" for c, i in flags.items()]
    num_ok = " AND ".join(_is_number(f"f[{i + 1}]") for i in numbers.values()) or "true"
    flag_ok = " AND ".join(f"coalesce(lower(f[{i + 1}]) IN ('true', 'false'), false)"
                           for i in flags.values()) or "true"
    return f"""{name}_raw AS (
  SELECT {keep}, try(decode(value)) AS txt FROM {table}
), {name}_split AS (
  SELECT {keep}, txt, list_transform({splitter}, lambda x: regexp_replace(x, {_TRIM}, '', 'g')) AS f
  FROM {name}_raw
), {name} AS (
  SELECT {keep}, {', '.join(cols)},
    CASE WHEN txt IS NULL THEN 'bad_utf8'
         WHEN len(f) < {min_fields} THEN 'too_few_fields'
         WHEN NOT ({num_ok}) THEN 'bad_number'
         WHEN NOT ({flag_ok}) THEN 'bad_flag' END AS reason
  FROM {name}_split
)"""


_POST_STRINGS = {"topic": 0, "message_id": 1, "create_time": 6, "user_name": 8, "message_url": 9, "text": 10}
_POST_NUMBERS = {"reposts": 11, "n_comments": 12, "likes": 13}
_USER_STRINGS = {"uid": 0, "name": 1, "bio": 2, "gender": 5, "verified_reason": 7, "user_url": 8, "location": 9}
_USER_NUMBERS = {"following": 3, "followers": 4}
_USER_FLAGS = {"verified": 6}

POSTS_CTE = _parsed("post_records", "posts", 14, _POST_STRINGS, _POST_NUMBERS)
TOLERANT_POSTS_CTE = _parsed("post_records", "tposts", 14, _POST_STRINGS, _POST_NUMBERS, tolerant=True)
COMMENTS_CTE = _parsed("comment_records", "comments", 4,
                       {"topic": 0, "message_id": 1, "text": 2, "uid": 3}, keep="record_id, sent_at")
USERS_CTE = _parsed("user_records", "users", 10, _USER_STRINGS, _USER_NUMBERS, _USER_FLAGS)
TOLERANT_USERS_CTE = _parsed("user_records", "tusers", 10, _USER_STRINGS, _USER_NUMBERS, _USER_FLAGS, tolerant=True)
COMMENTERS_CTE = _parsed("commenter_records", "commenters", 8,
                         {"topic": 0, "uid": 1, "gender": 6, "verified": 7})

POST_COLS = "record_id, topic, message_id, create_time, user_name, message_url, text, reposts, n_comments, likes"
USER_COLS = ("record_id, uid, name, bio, following, followers, gender, verified, verified_reason, "
             "user_url, location")
USER_VALUES = "name, bio, following, followers, gender, verified, verified_reason, user_url, location"

POST_STORE_CTE = POSTS_CTE + f""", post_store AS (
  SELECT message_id, record_id, topic, create_time, user_name, message_url, text, reposts, n_comments, likes
  FROM posts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_id DESC) = 1
)"""
USER_STORE_CTE = USERS_CTE + f""", user_store AS (
  SELECT uid, record_id, {USER_VALUES}
  FROM users WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY record_id DESC) = 1
)"""
GOOD_COMMENTS_CTE = COMMENTS_CTE + """, good_comments AS (
  SELECT record_id, sent_at, topic, message_id, text, uid FROM comments WHERE reason IS NULL
)"""

PARSE_POSTS_SQL = f"WITH {POSTS_CTE} SELECT {POST_COLS} FROM posts WHERE reason IS NULL"
PARSE_POSTS_TOLERANT_SQL = f"WITH {TOLERANT_POSTS_CTE} SELECT {POST_COLS} FROM tposts WHERE reason IS NULL"
PARSE_COMMENTS_SQL = (f"WITH {COMMENTS_CTE} SELECT record_id, CAST(sent_at AS TIMESTAMP) AS sent_at, topic, "
                      "message_id, text, uid FROM comments WHERE reason IS NULL")
PARSE_USERS_SQL = f"WITH {USERS_CTE} SELECT {USER_COLS} FROM users WHERE reason IS NULL"
PARSE_USERS_TOLERANT_SQL = f"WITH {TOLERANT_USERS_CTE} SELECT {USER_COLS} FROM tusers WHERE reason IS NULL"
PARSE_TOPIC_COMMENTERS_SQL = (f"WITH {COMMENTERS_CTE} SELECT record_id, topic, uid, gender, verified "
                              "FROM commenters WHERE reason IS NULL")

LOAD_POST_STORE_SQL = f"WITH {POST_STORE_CTE} SELECT * FROM post_store"
LOAD_USER_STORE_SQL = f"WITH {USER_STORE_CTE} SELECT * FROM user_store"
LOAD_COMMENT_STORE_SQL = f"""WITH {GOOD_COMMENTS_CTE}
SELECT message_id, uid, record_id, topic, text FROM good_comments
QUALIFY row_number() OVER (PARTITION BY message_id, uid ORDER BY record_id DESC) = 1"""

REJECTED_RECORDS_REPORT_SQL = f"""WITH {POSTS_CTE}, {COMMENTS_CTE}, {USERS_CTE}, rejects AS (
  SELECT 'posts' AS source, reason, record_id FROM posts WHERE reason IS NOT NULL
  UNION ALL SELECT 'comments', reason, record_id FROM comments WHERE reason IS NOT NULL
  UNION ALL SELECT 'users', reason, record_id FROM users WHERE reason IS NOT NULL
)
SELECT source, reason, count(*) AS records, min(record_id) AS first_record_id FROM rejects GROUP BY source, reason"""

STOP_WORD_LIST_SQL = rf"""SELECT DISTINCT word FROM (
  SELECT regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), {_TRIM}, '', 'g') AS word FROM stop_words
) WHERE word <> ''"""

LABELLED_CORPUS_SQL = r"""SELECT doc_id, string_split(path, '/')[2] AS task, string_split(path, '/')[-2] AS label,
  regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
FROM labelled_texts"""

_HEAT = """ranked AS (
  SELECT message_id, record_id,
    0.5 * (CASE WHEN max(reposts) OVER () = min(reposts) OVER () THEN 0.5
           ELSE CAST(reposts - min(reposts) OVER () AS DOUBLE) / CAST(max(reposts) OVER () - min(reposts) OVER () AS DOUBLE) END)
  + 0.3 * (CASE WHEN max(n_comments) OVER () = min(n_comments) OVER () THEN 0.5
           ELSE CAST(n_comments - min(n_comments) OVER () AS DOUBLE) / CAST(max(n_comments) OVER () - min(n_comments) OVER () AS DOUBLE) END)
  + 0.2 * (CASE WHEN max(likes) OVER () = min(likes) OVER () THEN 0.5
           ELSE CAST(likes - min(likes) OVER () AS DOUBLE) / CAST(max(likes) OVER () - min(likes) OVER () AS DOUBLE) END) AS weight
  FROM posts WHERE reason IS NULL
), top AS (
  SELECT message_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, message_id, record_id) - 1 AS BIGINT) AS id
  FROM ranked ORDER BY weight DESC, message_id, record_id LIMIT 20
)"""
HOT_POST_RANKING_SQL = f"WITH {POSTS_CTE}, {_HEAT} SELECT message_id, weight, id FROM top"
HOT_POST_DETAILS_SQL = f"""WITH {POST_STORE_CTE}, {_HEAT}
SELECT t.id + 1 AS rank, t.message_id, t.weight, s.topic, s.create_time, s.user_name, s.text, s.reposts,
  s.n_comments, s.likes
FROM top t LEFT JOIN post_store s ON s.message_id = t.message_id ORDER BY rank"""

SEARCH_POSTS_SQL = f"""WITH {POST_STORE_CTE}
SELECT message_id, topic, create_time, reposts, n_comments, likes FROM post_store WHERE topic LIKE '%高温%'"""

PAGINATE_POSTS_SQL = f"""WITH {POST_STORE_CTE}, total AS (SELECT count(*) AS n FROM post_store)
SELECT message_id, topic, create_time, CAST(1 AS BIGINT) AS page_num, CAST(15 AS BIGINT) AS page_size,
  n AS total_rows, CAST(ceil(n / 15.0) AS BIGINT) AS pages, CAST(1 AS BIGINT) AS first_row,
  CAST(least(15, n) AS BIGINT) AS last_row
FROM post_store, total ORDER BY message_id LIMIT 15"""

FIRST_KEYS_PREVIEW_SQL = f"WITH {USER_STORE_CTE} SELECT uid, name, location FROM user_store ORDER BY uid LIMIT 10"

ENGAGEMENT_SERIES_SQL = f"WITH {POST_STORE_CTE} SELECT topic, message_id, reposts, n_comments, likes FROM post_store"

POSTS_IN_TIME_RANGE_SQL = f"""WITH {POST_STORE_CTE}
SELECT message_id, topic, create_time FROM post_store
WHERE create_time >= '2020-06-01' AND create_time <= '2020-06-30'"""

TOPIC_POST_COUNTS_SQL = f"""WITH {POST_STORE_CTE}
SELECT topic, count(*) AS num FROM post_store
WHERE create_time >= '2020-06-01' AND create_time <= '2020-06-30' GROUP BY topic"""

_DAY = r"""CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
            OR regexp_full_match(create_time, '[0-9]{4}/[0-9]{2}/[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
  THEN CAST(coalesce(try_strptime(replace(create_time, '/', '-'), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(replace(create_time, '/', '-'), '%Y-%m-%d %H:%M'),
                     try_strptime(replace(create_time, '/', '-'), '%Y-%m-%d')) AS DATE) END"""

POST_DAYS_SQL = f"WITH {POST_STORE_CTE} SELECT message_id, create_time, {_DAY} AS day FROM post_store"

TOPIC_DAILY_COUNTS_SQL = f"""WITH {POST_STORE_CTE}, kept AS (
  SELECT topic, {_DAY} AS day FROM post_store
  WHERE topic = '高温天气' AND create_time >= '2020-07-01' AND create_time <= '2020-07-31'
) SELECT topic, day, count(*) AS num FROM kept GROUP BY topic, day"""

_JOINED = f"""{GOOD_COMMENTS_CTE}, {USER_STORE_CTE}, joined AS (
  SELECT c.record_id, c.topic, c.message_id, c.uid, u.gender, u.verified, u.followers, u.location
  FROM good_comments c JOIN user_store u ON u.uid = c.uid
)"""
COMMENTS_WITH_USERS_SQL = f"WITH {_JOINED} SELECT * FROM joined"

_REGION_CASE = ("CASE location " + " ".join(f"WHEN '{n}' THEN {c}" for n, c in REGION_CODES.items())
                + " ELSE 100 END")
REGION_CODES_SQL = f"WITH {USER_STORE_CTE} SELECT uid, location, CAST({_REGION_CASE} AS INTEGER) AS code FROM user_store"
GENDER_CODES_SQL = f"""WITH {USER_STORE_CTE}
SELECT uid, gender, CAST(CASE lower(gender) WHEN 'm' THEN 0 WHEN 'f' THEN 1 ELSE -1 END AS INTEGER) AS code
FROM user_store"""

_LOCATION = f"""{_JOINED}, counts AS (
  SELECT topic, location, count(*) AS num, {_REGION_CASE} AS code FROM joined GROUP BY topic, location
), wide AS (
  SELECT topic, {', '.join(f'CAST(coalesce(max(num) FILTER (WHERE code = {c}), 0) AS BIGINT) AS c_{c}'
                           for c in REGION_CODE_LIST)}
  FROM counts GROUP BY topic
)"""
TOPIC_LOCATION_TABLE_SQL = f"WITH {_LOCATION} SELECT * FROM wide"
TOPIC_LOCATION_MAP_SQL = f"WITH {_LOCATION} " + " UNION ALL ".join(
    f"SELECT topic, '{n}' AS region, c_{c} AS num FROM wide" for n, c in MAP_REGIONS)

_DEMOGRAPHICS = f"""{COMMENTERS_CTE}, demo AS (
  SELECT topic, count(*) AS total,
    count(*) FILTER (WHERE lower(gender) = 'm') AS male, count(*) FILTER (WHERE lower(gender) = 'f') AS female,
    count(*) FILTER (WHERE lower(verified) = 'true') AS verified,
    count(*) FILTER (WHERE lower(verified) = 'false') AS unverified
  FROM commenters WHERE reason IS NULL GROUP BY topic
)"""
COMMENTER_DEMOGRAPHICS_SQL = f"WITH {_DEMOGRAPHICS} SELECT * FROM demo"
DEMOGRAPHIC_SHARES_SQL = f"""WITH {_DEMOGRAPHICS}
SELECT topic,
  CASE WHEN male + female > 0 THEN 100.0 * male / (male + female) END AS male_pct,
  CASE WHEN male + female > 0 THEN 100.0 * female / (male + female) END AS female_pct,
  CASE WHEN verified + unverified > 0 THEN 100.0 * verified / (verified + unverified) END AS verified_pct,
  CASE WHEN verified + unverified > 0 THEN 100.0 * unverified / (verified + unverified) END AS unverified_pct
FROM demo"""

COMMENTER_DEMOGRAPHICS_FROM_COMMENTS_SQL = f"""WITH {_JOINED}
SELECT topic, count(*) AS total,
  count(*) FILTER (WHERE lower(gender) = 'm') AS male, count(*) FILTER (WHERE lower(gender) = 'f') AS female,
  count(*) FILTER (WHERE verified) AS verified, count(*) FILTER (WHERE NOT verified) AS unverified
FROM joined GROUP BY topic"""

INFLUENTIAL_COMMENTS_SQL = f"""WITH {_JOINED}
SELECT record_id, topic, message_id, uid, followers FROM joined WHERE followers > 100000"""

USER_LOOKUP_SQL = f"""WITH {USER_STORE_CTE}
SELECT uid, {USER_VALUES} FROM user_store WHERE uid IN ('1000000000', '1000000001', '1000000002')"""

KEYED_SCAN_BY_VALUE_SQL = f"WITH {USER_STORE_CTE} SELECT uid, location AS value FROM user_store WHERE location = '北京'"

COMMENT_KEY_COLLISIONS_SQL = f"""WITH {GOOD_COMMENTS_CTE}, pairs AS (
  SELECT DISTINCT message_id, uid, message_id || uid AS row_key FROM good_comments
)
SELECT a.row_key, a.message_id AS message_id_a, a.uid AS uid_a, b.message_id AS message_id_b, b.uid AS uid_b
FROM pairs a JOIN pairs b ON a.row_key = b.row_key
WHERE a.message_id < b.message_id OR (a.message_id = b.message_id AND a.uid < b.uid)"""

HOT_TOPICS_SQL = f"""WITH {GOOD_COMMENTS_CTE}, counts AS (SELECT topic, count(*) AS comments FROM good_comments GROUP BY topic)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, topic) AS INTEGER) AS rank, topic, comments
FROM counts ORDER BY comments DESC, topic LIMIT 10"""

POSTS_WITHOUT_COMMENTS_SQL = f"""WITH {POST_STORE_CTE}, {GOOD_COMMENTS_CTE}
SELECT message_id, topic, n_comments FROM post_store p
WHERE NOT EXISTS (SELECT 1 FROM good_comments c WHERE c.message_id = p.message_id)"""

DUPLICATE_PROFILE_VERSIONS_SQL = f"""WITH {USERS_CTE}
SELECT uid, count(*) AS records, count(DISTINCT followers) AS distinct_followers,
  min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM users WHERE reason IS NULL GROUP BY uid HAVING count(*) >= 2"""

_EDIT_BASE = f"{USER_STORE_CTE}, base AS (SELECT uid, {USER_VALUES} FROM user_store)"
_VALUE_LIST = [c.strip() for c in USER_VALUES.split(",")]

UPSERT_USERS_SQL = f"""WITH {_EDIT_BASE}, ch AS (
  SELECT uid, {', '.join(f'arg_max({c}, edit_id) FILTER (WHERE {c} IS NOT NULL) AS n_{c}' for c in _VALUE_LIST)}
  FROM user_edits WHERE op = 'put' GROUP BY uid
)
SELECT coalesce(b.uid, ch.uid) AS uid, {', '.join(f'coalesce(ch.n_{c}, b.{c}) AS {c}' for c in _VALUE_LIST)}
FROM base b FULL OUTER JOIN ch ON ch.uid = b.uid"""

PATCH_USERS_SQL = f"""WITH {_EDIT_BASE}, ch AS (
  SELECT uid, {', '.join(f'arg_max({c}, edit_id) FILTER (WHERE {c} IS NOT NULL) AS n_{c}' for c in _VALUE_LIST)}
  FROM user_edits WHERE op = 'update_selective' GROUP BY uid
)
SELECT b.uid, {', '.join(f'coalesce(ch.n_{c}, b.{c}) AS {c}' for c in _VALUE_LIST)}
FROM base b LEFT JOIN ch ON ch.uid = b.uid"""

REPLACE_USERS_SQL = f"""WITH {_EDIT_BASE}, ch AS (
  SELECT * FROM user_edits WHERE op = 'update'
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY edit_id DESC) = 1
)
SELECT b.uid, {', '.join(f'CASE WHEN ch.uid IS NULL THEN b.{c} ELSE ch.{c} END AS {c}' for c in _VALUE_LIST)}
FROM base b LEFT JOIN ch ON ch.uid = b.uid"""

APPEND_USERS_SQL = f"""WITH {_EDIT_BASE}
SELECT CAST(NULL AS BIGINT) AS edit_id, uid, {USER_VALUES} FROM base
UNION ALL SELECT edit_id, uid, {USER_VALUES} FROM user_edits WHERE op = 'insert'"""

DELETE_USERS_SQL = f"""WITH {_EDIT_BASE}
SELECT uid, name, location FROM base
WHERE uid NOT IN (SELECT uid FROM user_edits WHERE op = 'delete')"""

CLEAR_USER_COLUMNS_SQL = f"""WITH {_EDIT_BASE}, cl AS (
  SELECT uid, unnest(cleared) AS name FROM user_edits WHERE op = 'delete_columns'
), flags AS (SELECT uid, list(DISTINCT name) AS names FROM cl GROUP BY uid)
SELECT b.uid, {', '.join(f"CASE WHEN list_contains(coalesce(f.names, []), '{c}') THEN NULL ELSE b.{c} END AS {c}"
                        for c in _VALUE_LIST)}
FROM base b LEFT JOIN flags f ON f.uid = b.uid"""

_CELL_ROWS = " UNION ALL ".join(
    f"SELECT uid, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM base" for c in _VALUE_LIST)
USER_CELLS_SQL = f"""WITH {_EDIT_BASE}, cells AS (
  {_CELL_ROWS}
) SELECT uid, col AS "column", value FROM cells WHERE value IS NOT NULL"""

EXPORT_STORE_TABLES_SQL = f"WITH {_EDIT_BASE} SELECT * FROM base"


TOPIC_ENGAGEMENT_TOTALS_SQL = f"""WITH {POST_STORE_CTE}
SELECT topic, count(*) AS posts, sum(reposts) AS reposts, sum(n_comments) AS n_comments, sum(likes) AS likes
FROM post_store GROUP BY topic"""

COMMENT_HOURLY_VOLUME_SQL = f"""WITH {GOOD_COMMENTS_CTE}
SELECT topic, date_trunc('hour', CAST(sent_at AS TIMESTAMP)) AS hour, count(*) AS comments
FROM good_comments GROUP BY topic, date_trunc('hour', CAST(sent_at AS TIMESTAMP))"""


VERIFIED_SHARE_BY_REGION_SQL = f"""WITH {_JOINED}, coded AS (
  SELECT CAST({_REGION_CASE} AS INTEGER) AS code, verified FROM joined
)
SELECT code, count(*) AS comments, count(*) FILTER (WHERE verified) AS verified,
  CAST(count(*) FILTER (WHERE verified) AS DOUBLE) / count(*) AS verified_share
FROM coded GROUP BY code"""


TOPIC_VOLUME_SURGES_SQL = f"""WITH {COMMENTS_CTE}, days AS (
  SELECT topic, CAST(sent_at AS DATE) AS day, count(*) AS comments FROM comments WHERE reason IS NULL GROUP BY ALL
), based AS (
  SELECT a.topic, a.day, a.comments, coalesce(sum(b.comments), 0) / 7.0 AS baseline
  FROM days a LEFT JOIN days b ON a.topic = b.topic AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
)
SELECT topic, day, comments, CAST(baseline AS DOUBLE), CASE WHEN baseline > 0 THEN CAST(comments / baseline AS DOUBLE) END FROM based"""

POST_ENGAGEMENT_GROWTH_SQL = f"""WITH {_parsed("post_records", "crawls", 14, _POST_STRINGS, _POST_NUMBERS, keep="record_id, fetched_at")},
pairs AS (
  SELECT record_id, message_id, lag(record_id) OVER w AS previous, date_diff('microsecond', lag(fetched_at) OVER w, fetched_at) / 3.6e9 AS hours,
    reposts::HUGEINT - lag(reposts) OVER w AS a, n_comments::HUGEINT - lag(n_comments) OVER w AS b, likes::HUGEINT - lag(likes) OVER w AS c
  FROM crawls WHERE reason IS NULL WINDOW w AS (PARTITION BY message_id ORDER BY fetched_at, record_id)
)
SELECT record_id, message_id, previous, hours, a::DECIMAL(20, 0), b::DECIMAL(20, 0), c::DECIMAL(20, 0),
  CASE WHEN hours > 0 THEN (a + b + c)::DOUBLE / hours END
FROM pairs WHERE previous IS NOT NULL"""

POSTER_INFLUENCE_SQL = f"""WITH {_parsed("post_records", "written", 14, _POST_STRINGS | {"uid": 2}, _POST_NUMBERS)},
latest AS (
  SELECT * FROM written WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_id DESC) = 1
), authors AS (
  SELECT uid, count(*) AS posts, count(DISTINCT topic) AS topics, sum(reposts)::DECIMAL(38, 0) AS reposts,
    sum(n_comments)::DECIMAL(38, 0) AS n_comments, sum(likes)::DECIMAL(38, 0) AS likes FROM latest GROUP BY uid
), {USER_STORE_CTE}
SELECT a.*, u.followers, u.verified FROM authors a LEFT JOIN user_store u ON a.uid = u.uid"""


def all_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    return {
        "parse_posts": PARSE_POSTS_SQL,
        "parse_comments": PARSE_COMMENTS_SQL,
        "parse_users": PARSE_USERS_SQL,
        "parse_posts_tolerant": PARSE_POSTS_TOLERANT_SQL,
        "parse_users_tolerant": PARSE_USERS_TOLERANT_SQL,
        "parse_topic_commenters": PARSE_TOPIC_COMMENTERS_SQL,
        "load_post_store": LOAD_POST_STORE_SQL,
        "load_comment_store": LOAD_COMMENT_STORE_SQL,
        "load_user_store": LOAD_USER_STORE_SQL,
        "rejected_records_report": REJECTED_RECORDS_REPORT_SQL,
        "stop_word_list": STOP_WORD_LIST_SQL,
        "labelled_corpus": LABELLED_CORPUS_SQL,
        "hot_post_ranking": HOT_POST_RANKING_SQL,
        "hot_post_details": HOT_POST_DETAILS_SQL,
        "search_posts": SEARCH_POSTS_SQL,
        "paginate_posts": PAGINATE_POSTS_SQL,
        "first_keys_preview": FIRST_KEYS_PREVIEW_SQL,
        "engagement_series": ENGAGEMENT_SERIES_SQL,
        "posts_in_time_range": POSTS_IN_TIME_RANGE_SQL,
        "topic_post_counts": TOPIC_POST_COUNTS_SQL,
        "post_days": POST_DAYS_SQL,
        "topic_daily_counts": TOPIC_DAILY_COUNTS_SQL,
        "comments_with_users": COMMENTS_WITH_USERS_SQL,
        "region_codes": REGION_CODES_SQL,
        "gender_codes": GENDER_CODES_SQL,
        "topic_location_table": TOPIC_LOCATION_TABLE_SQL,
        "topic_location_map": TOPIC_LOCATION_MAP_SQL,
        "commenter_demographics": COMMENTER_DEMOGRAPHICS_SQL,
        "demographic_shares": DEMOGRAPHIC_SHARES_SQL,
        "commenter_demographics_from_comments": COMMENTER_DEMOGRAPHICS_FROM_COMMENTS_SQL,
        "influential_comments": INFLUENTIAL_COMMENTS_SQL,
        "user_lookup": USER_LOOKUP_SQL,
        "keyed_scan_by_value": KEYED_SCAN_BY_VALUE_SQL,
        "comment_key_collisions": COMMENT_KEY_COLLISIONS_SQL,
        "hot_topics": HOT_TOPICS_SQL,
        "posts_without_comments": POSTS_WITHOUT_COMMENTS_SQL,
        "duplicate_profile_versions": DUPLICATE_PROFILE_VERSIONS_SQL,
        "upsert_users": UPSERT_USERS_SQL,
        "patch_users": PATCH_USERS_SQL,
        "replace_users": REPLACE_USERS_SQL,
        "append_users": APPEND_USERS_SQL,
        "delete_users": DELETE_USERS_SQL,
        "clear_user_columns": CLEAR_USER_COLUMNS_SQL,
        "user_cells": USER_CELLS_SQL,
        "export_store_tables": EXPORT_STORE_TABLES_SQL,
        "topic_engagement_totals": TOPIC_ENGAGEMENT_TOTALS_SQL,
        "comment_hourly_volume": COMMENT_HOURLY_VOLUME_SQL,
        "verified_share_by_region": VERIFIED_SHARE_BY_REGION_SQL,
        "topic_volume_surges": TOPIC_VOLUME_SURGES_SQL,
        "post_engagement_growth": POST_ENGAGEMENT_GROWTH_SQL,
        "poster_influence": POSTER_INFLUENCE_SQL,
    }

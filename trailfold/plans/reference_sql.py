"""Plain SQL statements of what the jobs compute, for checking them.

Each constant is a DuckDB query over the input tables registered as views
under their table names (log_lines, log_files, ingest_ledger,
stored_profiles). They state the results without any of the Spark-side
chunking, so the test suite compares every job with an independent,
single-node formulation on small data. Folds are written with window
functions over each whole visitor, which is fine on a laptop and is exactly
what the Spark jobs avoid at scale.
"""

from __future__ import annotations

# JVM whitespace (see trailfold.functions.strings), as an RE2 class.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{_WS}'))"


def _len16(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _event_time(x: str) -> str:
    iso = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
    acc = (
        "'^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
        ":[0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000$'"
    )
    return (
        f"CASE WHEN regexp_matches({x}, {iso}) THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({x}, {acc}) THEN try_strptime({x}, '%d/%b/%Y:%H:%M:%S +0000') END"
    )


# Lines split into fields, with the verdict of every row.
_CLASSIFIED = f"""
split AS (
  SELECT *, string_split(rtrim(line, ','), ',') AS f FROM log_lines
),
cls AS (
  SELECT *,
    coalesce(len(f) = 10, false) AS ten,
    coalesce(len(f) = 10, false) AND NOT (f[7] = '-' AND f[9] = '-' AND f[10] = '-') AS has_action
  FROM split
),
ev AS (
  SELECT line_id, source_file, line_no, received_at, line, ten, has_action,
    f[3] AS app_id,
    CASE WHEN f[1] <> '-' AND f[2] <> '-' THEN f[1] || '@' || f[2] END AS user_id,
    f[5] AS log_time,
    CASE WHEN f[4] <> '-' THEN f[4] END AS ip,
    CASE WHEN f[7] <> '-' THEN f[7] END AS product_id,
    CASE WHEN f[7] = '-' AND f[9] <> '-' THEN f[9] END AS category_code,
    CASE WHEN f[7] = '-' AND f[9] = '-' AND f[10] <> '-' THEN {_jtrim('f[10]')} END AS keyword,
    f[2] AS f1, f[9] AS f8, f[10] AS f9
  FROM cls
),
tok AS (
  SELECT *,
    CASE WHEN NOT {_blank('product_id')} THEN '!!' || product_id
         WHEN NOT {_blank('category_code')} THEN '##' || category_code
         WHEN NOT {_blank('keyword')} THEN '@@' || keyword END AS token
  FROM ev
),
verdict AS (
  SELECT *,
    CASE WHEN NOT ten THEN 'field_count'
         WHEN NOT has_action THEN 'no_action'
         WHEN {_blank('app_id')} THEN 'blank_app_id'
         WHEN token IS NULL THEN 'blank_action' END AS reason
  FROM tok
),
parsed AS (
  SELECT * FROM verdict WHERE ten AND has_action
),
acts AS (
  SELECT line_id, source_file, received_at, app_id, user_id, token, log_time, ip, f1, f8, f9,
         {_event_time('log_time')} AS event_time
  FROM verdict WHERE reason IS NULL
),
dev AS (
  SELECT DISTINCT ON (line_id) * FROM acts
),
kinds AS (
  SELECT *, CASE substr(token, 1, 2) WHEN '!!' THEN 'product' WHEN '##' THEN 'category'
                 WHEN '@@' THEN 'keyword' END AS kind,
            substr(token, 3) AS value,
            CAST(event_time AS DATE) AS event_date
  FROM dev
)"""

# Each visitor's actions with repeat and cap state, folded in line_id order.
_FOLD = f"""
seq AS (
  SELECT *, lag(token) OVER (PARTITION BY app_id ORDER BY line_id) AS prev FROM acts
),
fr AS (
  SELECT *, (prev IS NULL OR token <> prev) AS fresh FROM seq
),
cum AS (
  SELECT *, coalesce(sum(CASE WHEN fresh THEN {_len16('token')} + 1 ELSE 0 END)
      OVER (PARTITION BY app_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM fr
),
capped AS (
  SELECT app_id,
    arg_max(user_id, line_id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    string_agg(token, ',' ORDER BY line_id) FILTER (WHERE fresh AND before <= 101) AS profile
  FROM cum GROUP BY app_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


DROP_BLANK_LINES_SQL = f"SELECT line_id, line FROM log_lines WHERE NOT {_blank('line')}"

FIELD_COUNT_FILTER_SQL = _with(_CLASSIFIED) + " SELECT line_id, line FROM cls WHERE ten"

SPLIT_FIELDS_SQL = _with(_CLASSIFIED) + """
SELECT line_id, f[1] AS account_left, f[2] AS account_right, f[3] AS app_id, f[4] AS ip,
       f[5] AS log_time, f[6] AS unused_5, f[7] AS product_id, f[8] AS unused_7,
       f[9] AS category_code, f[10] AS keyword
FROM cls WHERE ten"""

KEY_BY_APP_ID_SQL = _with(_CLASSIFIED) + " SELECT line_id, f[3] AS app_id, line FROM cls WHERE ten"

PARSE_EVENTS_SQL = _with(_CLASSIFIED) + """
SELECT line_id, app_id, user_id, log_time, ip, product_id, category_code, keyword FROM parsed"""

COMPOSE_USER_ID_SQL = _with(_CLASSIFIED) + " SELECT line_id, user_id FROM parsed"

NORMALIZE_IP_SQL = _with(_CLASSIFIED) + " SELECT line_id, ip FROM parsed"

SELECT_ACTION_SQL = _with(_CLASSIFIED) + " SELECT line_id, product_id, category_code, keyword FROM parsed"

TRIM_KEYWORD_SQL = _with(_CLASSIFIED) + " SELECT line_id, keyword FROM parsed WHERE keyword IS NOT NULL"

REQUIRE_APP_ID_SQL = _with(_CLASSIFIED) + f"""
SELECT line_id, app_id, user_id, log_time, ip, product_id, category_code, keyword
FROM parsed WHERE NOT {_blank('app_id')}"""

TAG_TOKENS_SQL = _with(_CLASSIFIED) + " SELECT line_id, token FROM parsed"

TO_ACTIONS_SQL = _with(_CLASSIFIED) + " SELECT line_id, app_id, user_id, token FROM acts"

DROP_UNCONVERTIBLE_SQL = _with(_CLASSIFIED) + " SELECT line_id, line FROM verdict WHERE reason IS NULL"

REJECTED_LINES_SQL = _with(_CLASSIFIED) + " SELECT line_id, line, reason FROM verdict WHERE reason IS NOT NULL"

GROUP_BY_APP_ID_SQL = _with(_CLASSIFIED) + " SELECT DISTINCT app_id FROM acts"

LAST_USER_ID_SQL = _with(_CLASSIFIED) + """
SELECT app_id, arg_max(user_id, line_id) FILTER (WHERE user_id IS NOT NULL) AS user_id
FROM acts GROUP BY app_id"""

CONCAT_TOKENS_SQL = _with(_CLASSIFIED) + """
SELECT app_id, string_agg(token, ',' ORDER BY line_id) AS profile FROM acts GROUP BY app_id"""

COLLAPSE_REPEATS_SQL = _with(_CLASSIFIED, _FOLD) + " SELECT line_id, app_id, token FROM cum WHERE fresh"

CAP_PROFILE_SQL = _with(_CLASSIFIED, _FOLD) + """
SELECT line_id, app_id, token FROM cum WHERE fresh AND before <= 101"""

PROFILES_CAPPED_SQL = _with(_CLASSIFIED, _FOLD) + " SELECT app_id, user_id, profile FROM capped"

PROFILES_UNCAPPED_SQL = _with(_CLASSIFIED, _FOLD) + """
SELECT app_id, arg_max(user_id, line_id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       string_agg(token, ',' ORDER BY line_id) FILTER (WHERE fresh) AS profile
FROM cum GROUP BY app_id"""

LAST_TOKEN_SQL = _with(_CLASSIFIED, _FOLD) + """
SELECT app_id, string_split(profile, ',')[-1] AS token FROM capped"""

PROFILE_TOKENS_SQL = _with(_CLASSIFIED, _FOLD) + """,
ex AS (SELECT app_id, unnest(string_split(profile, ',')) AS token,
              generate_subscripts(string_split(profile, ','), 1) AS position FROM capped)
SELECT app_id, CAST(position AS INTEGER) AS position,
       CASE substr(token, 1, 2) WHEN '!!' THEN 'product' WHEN '##' THEN 'category'
            WHEN '@@' THEN 'keyword' END AS kind,
       substr(token, 3) AS value
FROM ex"""

# Fold of partial profiles: skip a partial equal to the last token so far,
# append while the result is at most 100 units; written as a recursive fold
# over each visitor's partials in order, straight from the rule.
_PARTIAL_FOLD = f"""
fold(app_id, rn, user_id, profile) AS (
  SELECT app_id, rn, user_id, profile FROM parts WHERE rn = 1
  UNION ALL
  SELECT p.app_id, p.rn,
    CASE WHEN NOT {_blank('p.user_id')} THEN p.user_id ELSE f.user_id END,
    CASE WHEN p.profile = string_split(f.profile, ',')[-1] THEN f.profile
         WHEN {_len16('f.profile')} <= 100 THEN f.profile || ',' || p.profile
         ELSE f.profile END
  FROM fold f JOIN parts p ON p.app_id = f.app_id AND p.rn = f.rn + 1
),
merged AS (
  SELECT app_id, arg_max(user_id, rn) AS user_id, arg_max(profile, rn) AS profile
  FROM fold GROUP BY app_id
)"""

MERGE_PROFILES_SQL = """
WITH RECURSIVE parts AS (
  SELECT app_id, user_id, profile, row_number() OVER (PARTITION BY app_id ORDER BY row_id) AS rn
  FROM stored_profiles
),""" + _PARTIAL_FOLD + " SELECT app_id, user_id, profile FROM merged"

PROFILE_STORE_UPSERT_SQL = (
    "WITH RECURSIVE "
    + _CLASSIFIED.strip()
    + ","
    + _FOLD
    + """,
allp AS (
  SELECT app_id, user_id, profile, 0 AS batch, row_id FROM stored_profiles
  UNION ALL
  SELECT app_id, user_id, profile, 1 AS batch, 0 AS row_id FROM capped
),
parts AS (
  SELECT app_id, user_id, profile,
         row_number() OVER (PARTITION BY app_id ORDER BY batch, row_id) AS rn FROM allp
),"""
    + _PARTIAL_FOLD
    + " SELECT app_id, user_id, profile FROM merged"
)

DAILY_PARTIALS_MERGED_SQL = (
    "WITH RECURSIVE "
    + _CLASSIFIED.strip()
    + f""",
fseq AS (
  SELECT *, lag(token) OVER (PARTITION BY source_file, app_id ORDER BY line_id) AS prev FROM acts
),
ffr AS (SELECT *, (prev IS NULL OR token <> prev) AS fresh FROM fseq),
fcum AS (
  SELECT *, coalesce(sum(CASE WHEN fresh THEN {_len16('token')} + 1 ELSE 0 END)
      OVER (PARTITION BY source_file, app_id ORDER BY line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM ffr
),
fparts AS (
  SELECT source_file, app_id, min(line_id) AS start,
    arg_max(user_id, line_id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    string_agg(token, ',' ORDER BY line_id) FILTER (WHERE fresh AND before <= 101) AS profile
  FROM fcum GROUP BY source_file, app_id
),
parts AS (
  SELECT app_id, user_id, profile, row_number() OVER (PARTITION BY app_id ORDER BY start) AS rn
  FROM fparts
),"""
    + _PARTIAL_FOLD
    + " SELECT app_id, user_id, profile FROM merged"
)

PROFILE_CHANGES_VS_STORE_SQL = (
    "WITH RECURSIVE "
    + _CLASSIFIED.strip()
    + ","
    + _FOLD
    + """,
parts AS (
  SELECT app_id, user_id, profile, row_number() OVER (PARTITION BY app_id ORDER BY row_id) AS rn
  FROM stored_profiles
),"""
    + _PARTIAL_FOLD
    + """
SELECT coalesce(m.app_id, c.app_id) AS app_id,
  CASE WHEN m.app_id IS NULL THEN 'new' WHEN c.app_id IS NULL THEN 'absent'
       WHEN m.profile = c.profile AND m.user_id IS NOT DISTINCT FROM c.user_id THEN 'unchanged'
       ELSE 'changed' END AS change,
  m.profile AS stored_profile, c.profile AS new_profile
FROM merged m FULL OUTER JOIN capped c ON m.app_id = c.app_id"""
)

EVENT_TIME_PARSE_SQL = _with(_CLASSIFIED) + " SELECT line_id, event_time FROM dev"

EVENT_TABLE_BY_DAY_SQL = _with(_CLASSIFIED) + """
SELECT line_id, event_date, event_time, received_at, app_id, user_id, ip, kind, value FROM kinds"""

ACTION_COUNTS_DAILY_SQL = _with(_CLASSIFIED) + """
SELECT event_date, kind, count(*) AS events, count(DISTINCT app_id) AS visitors
FROM kinds GROUP BY event_date, kind"""

TOP_PRODUCTS_SQL = _with(_CLASSIFIED) + """
SELECT CAST(row_number() OVER (ORDER BY visitors DESC, events DESC, product_id) AS INTEGER) AS rank,
       product_id, visitors, events
FROM (SELECT value AS product_id, count(DISTINCT app_id) AS visitors, count(*) AS events
      FROM kinds WHERE kind = 'product' GROUP BY value)
ORDER BY rank LIMIT 100"""

TOP_KEYWORDS_SQL = _with(_CLASSIFIED) + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, visitors DESC, keyword) AS INTEGER) AS rank,
       keyword, events, visitors
FROM (SELECT value AS keyword, count(*) AS events, count(DISTINCT app_id) AS visitors
      FROM kinds WHERE kind = 'keyword' GROUP BY value)
ORDER BY rank LIMIT 100"""

CATEGORY_VISITOR_COUNTS_SQL = _with(_CLASSIFIED) + """
SELECT value AS category_code, count(*) AS events, count(DISTINCT app_id) AS visitors
FROM kinds WHERE kind = 'category' GROUP BY value"""

VISITOR_DAILY_ACTIVITY_SQL = _with(_CLASSIFIED) + """
SELECT app_id, event_date, count(*) AS events,
  count(*) FILTER (WHERE kind = 'product') AS products,
  count(*) FILTER (WHERE kind = 'category') AS categories,
  count(*) FILTER (WHERE kind = 'keyword') AS keywords,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM kinds GROUP BY app_id, event_date"""

IP_VISITOR_FANOUT_SQL = _with(_CLASSIFIED) + """
SELECT ip, count(DISTINCT app_id) AS visitors, count(DISTINCT user_id) AS accounts, count(*) AS events
FROM dev WHERE ip IS NOT NULL GROUP BY ip"""

CHANNEL_MIX_SQL = _with(_CLASSIFIED) + """
SELECT f1 AS channel, count(DISTINCT user_id) AS accounts, count(DISTINCT app_id) AS visitors,
       count(*) AS events
FROM dev WHERE user_id IS NOT NULL GROUP BY f1"""

ACCOUNT_VISITOR_LINKS_SQL = _with(_CLASSIFIED) + """
SELECT user_id, app_id, count(*) AS events, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM dev WHERE user_id IS NOT NULL GROUP BY user_id, app_id"""

VISITOR_SUMMARY_SQL = _with(_CLASSIFIED) + """
SELECT app_id, count(*) AS events, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT user_id) AS accounts,
  count(*) FILTER (WHERE kind = 'product') AS products,
  count(*) FILTER (WHERE kind = 'category') AS categories,
  count(*) FILTER (WHERE kind = 'keyword') AS keywords
FROM kinds GROUP BY app_id"""

NEW_VISITORS_DAILY_SQL = _with(_CLASSIFIED) + """,
timed AS (SELECT * FROM kinds WHERE event_time IS NOT NULL),
firsts AS (SELECT app_id, min(event_date) AS event_date FROM timed GROUP BY app_id)
SELECT f.event_date, count(*) AS new_visitors,
  (SELECT count(DISTINCT app_id) FROM timed t WHERE t.event_date = f.event_date) AS active_visitors
FROM firsts f GROUP BY f.event_date"""

LATE_ARRIVALS_SQL = _with(_CLASSIFIED) + """
SELECT line_id, source_file, event_time, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(event_time::TIMESTAMPTZ)) / 1000000) AS BIGINT) AS delay_seconds
FROM dev
WHERE event_time IS NOT NULL
  AND epoch_us(received_at) - epoch_us(event_time::TIMESTAMPTZ) > 3600000000"""

VISITOR_RETENTION_SQL = _with(_CLASSIFIED) + """,
days AS (SELECT DISTINCT app_id, event_date FROM kinds WHERE event_time IS NOT NULL),
cohorts AS (SELECT app_id, min(event_date) AS cohort_date FROM days GROUP BY app_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(event_date - cohort_date AS INT) AS day_no, count(*) AS visitors, cohort_size,
  count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (app_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, event_date, cohort_size"""

KEYWORD_VARIANTS_SQL = _with(_CLASSIFIED) + """,
spellings AS (
  SELECT lower(value) AS keyword, f9 AS variant, count(*) AS events
  FROM kinds WHERE kind = 'keyword' GROUP BY ALL
)
SELECT * FROM spellings QUALIFY count(*) OVER (PARTITION BY keyword) > 1"""

HOT_VISITORS_SQL = _with(_CLASSIFIED) + """
SELECT app_id, count(*) AS events, count(*) / (SELECT count(*) FROM dev) AS share
FROM dev GROUP BY app_id HAVING count(*) / (SELECT count(*) FROM dev) >= 0.01"""

PRODUCT_CATEGORY_MAP_SQL = _with(_CLASSIFIED) + f""",
pc AS (
  SELECT value AS product_id, f8 AS category_code, count(*) AS events
  FROM kinds WHERE kind = 'product' AND f8 <> '-' AND NOT {_blank('f8')}
  GROUP BY value, f8
)
SELECT product_id, category_code, events, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY events DESC, category_code) AS rn,
         count(*) OVER (PARTITION BY product_id) AS categories
  FROM pc) WHERE rn = 1"""

TOKEN_TRANSITIONS_SQL = _with(_CLASSIFIED, _FOLD) + """,
col AS (SELECT *, lag(token) OVER (PARTITION BY app_id ORDER BY line_id) AS from_token
        FROM cum WHERE fresh)
SELECT from_token, token AS to_token, count(*) AS transitions, count(DISTINCT app_id) AS visitors
FROM col WHERE from_token IS NOT NULL GROUP BY from_token, token"""

SEARCH_THEN_PRODUCT_SQL = _with(_CLASSIFIED, _FOLD) + """,
col AS (SELECT *, lag(token) OVER (PARTITION BY app_id ORDER BY line_id) AS from_token
        FROM cum WHERE fresh)
SELECT substr(from_token, 3) AS keyword, substr(token, 3) AS product_id,
       count(*) AS transitions, count(DISTINCT app_id) AS visitors
FROM col WHERE from_token LIKE '@@%' AND token LIKE '!!%'
GROUP BY substr(from_token, 3), substr(token, 3)"""

VISITOR_ACCOUNT_CHANGES_SQL = _with(_CLASSIFIED) + """,
u AS (SELECT line_id, app_id, user_id,
        lag(user_id) OVER (PARTITION BY app_id ORDER BY line_id) AS prev
      FROM dev WHERE user_id IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> user_id THEN 1 ELSE 0 END)
        OVER (PARTITION BY app_id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS run_no FROM u)
SELECT app_id, CAST(run_no AS INTEGER) AS run_no, any_value(user_id) AS user_id,
       min(line_id) AS from_line_id, max(line_id) AS to_line_id, count(*) AS events
FROM r GROUP BY app_id, run_no"""

VISITOR_SESSIONS_SQL = _with(_CLASSIFIED) + """,
t AS (SELECT line_id, app_id, token, event_time,
        lag(event_time) OVER (PARTITION BY app_id ORDER BY event_time, line_id) AS prev
      FROM dev WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY app_id ORDER BY event_time, line_id ROWS UNBOUNDED PRECEDING) AS session_no
      FROM t)
SELECT app_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events, count(DISTINCT token) AS distinct_tokens
FROM s GROUP BY app_id, session_no"""

PROFILES_CAPPED_EVENT_ORDER_SQL = _with(_CLASSIFIED) + f""",
eseq AS (
  SELECT *, lag(token) OVER w AS prev FROM acts
  WINDOW w AS (PARTITION BY app_id ORDER BY event_time NULLS LAST, line_id)
),
efr AS (SELECT *, (prev IS NULL OR token <> prev) AS fresh FROM eseq),
ecum AS (
  SELECT *, coalesce(sum(CASE WHEN fresh THEN {_len16('token')} + 1 ELSE 0 END) OVER
      (PARTITION BY app_id ORDER BY event_time NULLS LAST, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM efr
)
SELECT app_id,
  arg_max(user_id, [coalesce(epoch(event_time), 1099511627776), line_id]) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  string_agg(token, ',' ORDER BY event_time NULLS LAST, line_id) FILTER (WHERE fresh AND before <= 101) AS profile
FROM ecum GROUP BY app_id"""

ACCEPTED_LINE_COUNTS_SQL = _with(_CLASSIFIED) + """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, count(DISTINCT line_id) AS distinct_lines
FROM verdict GROUP BY source_file"""

REJECT_REASON_SUMMARY_SQL = _with(_CLASSIFIED) + """
SELECT source_file, reason, count(DISTINCT line_id) AS lines
FROM verdict WHERE reason IS NOT NULL GROUP BY source_file, reason"""

DUPLICATE_DELIVERIES_SQL = """
SELECT line_id, any_value(source_file) AS source_file, any_value(line_no) AS line_no, count(*) AS copies
FROM log_lines GROUP BY line_id HAVING count(*) >= 2"""

FILE_LINE_RECONCILIATION_SQL = """
WITH s AS (SELECT source_file AS file_path, count(DISTINCT line_id) AS distinct_lines,
                  count(*) AS delivered_rows FROM log_lines GROUP BY source_file)
SELECT coalesce(f.file_path, s.file_path) AS file_path, f.line_count AS reported_lines,
  coalesce(s.distinct_lines, 0) AS distinct_lines, coalesce(s.delivered_rows, 0) AS delivered_rows,
  CASE WHEN f.file_path IS NULL THEN 'unlisted' WHEN f.line_count IS NULL THEN 'unreported'
       WHEN f.line_count = coalesce(s.distinct_lines, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM log_files f FULL OUTER JOIN s ON f.file_path = s.file_path"""

LEDGER_FILE_STATUS_SQL = """
WITH l AS (
  SELECT file_path, count(*) AS attempts, bool_or(status = 'done') AS done,
    arg_max(status, [epoch_us(started_at), CASE status WHEN 'done' THEN 3 WHEN 'failed' THEN 2
                                           WHEN 'running' THEN 1 ELSE 0 END]) AS last_status
  FROM ingest_ledger GROUP BY file_path
)
SELECT coalesce(f.file_path, l.file_path) AS file_path, coalesce(l.attempts, 0) AS attempts,
  coalesce(l.done, false) AS done, l.last_status, NOT coalesce(l.done, false) AS pending,
  f.file_path IS NOT NULL AS listed
FROM log_files f FULL OUTER JOIN l ON f.file_path = l.file_path"""

INGEST_RUN_REPORT_SQL = """
SELECT run_id, count(DISTINCT file_path) AS files, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'done') AS done, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'running') AS running, coalesce(sum(lines_read), 0) AS lines_read,
  min(started_at) AS started_at,
  CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) = 0 THEN max(finished_at) END AS finished_at
FROM ingest_ledger GROUP BY run_id"""

STORED_DUPLICATE_VISITORS_SQL = """
SELECT app_id, count(*) AS stored_rows, count(DISTINCT profile) AS distinct_profiles,
  count(DISTINCT run_id) AS runs, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM stored_profiles GROUP BY app_id HAVING count(*) >= 2"""

STORED_PROFILE_LATEST_SQL = """
SELECT app_id, row_id, run_id, user_id, profile FROM stored_profiles
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY row_id DESC) = 1"""

RESUME_AFTER_STOP_SQL = (
    _with(_CLASSIFIED.replace("FROM log_lines", "FROM pending_log_lines"), _FOLD)
    + " SELECT app_id, user_id, profile FROM capped"
).replace(
    "WITH ",
    "WITH pending_log_lines AS (SELECT * FROM log_lines WHERE source_file NOT IN "
    "(SELECT file_path FROM ingest_ledger WHERE status = 'done')),",
    1,
)

COVIEWED_PRODUCTS_SQL = _with(_CLASSIFIED) + """,
vp AS (SELECT DISTINCT app_id, value AS product FROM kinds WHERE kind = 'product')
SELECT a.product AS product_a, b.product AS product_b, count(*) AS visitors
FROM vp a JOIN vp b ON a.app_id = b.app_id AND a.product < b.product
GROUP BY a.product, b.product HAVING count(*) >= 3"""

PRODUCT_RECOMMENDATIONS_SQL = _with(_CLASSIFIED) + """,
vp AS (SELECT DISTINCT app_id, value AS product FROM kinds WHERE kind = 'product'),
links AS (
  SELECT a.product, b.product AS other, count(*) AS visitors
  FROM vp a JOIN vp b ON a.app_id = b.app_id AND a.product <> b.product
  GROUP BY a.product, b.product HAVING count(*) >= 3
),
scored AS (
  SELECT vp.app_id, other AS product_id, CAST(sum(visitors) AS BIGINT) AS score
  FROM vp JOIN links USING (product)
  WHERE NOT EXISTS (SELECT 1 FROM vp own WHERE own.app_id = vp.app_id AND own.product = other)
  GROUP BY vp.app_id, other
)
SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
  product_id, score
FROM scored QUALIFY rank <= 10"""

PROFILE_TABLE_SQL = PROFILES_CAPPED_SQL

SCAN_LOGS_SQL = "SELECT line_id, source_file, line_no, received_at, line FROM log_lines"

PROFILE_CAP_LOSS_SQL = _with(_CLASSIFIED, _FOLD) + f"""
SELECT app_id, count(*) FILTER (WHERE fresh) AS collapsed_tokens,
  count(*) FILTER (WHERE fresh AND before <= 101) AS kept_tokens,
  count(*) FILTER (WHERE fresh AND before > 101) AS dropped_tokens,
  CAST(coalesce(sum({_len16('token')} + 1) FILTER (WHERE fresh AND before <= 101), 0) - 1 AS INTEGER) AS capped_length
FROM cum GROUP BY app_id"""

EVENT_FUNNELS_SQL = _with(_CLASSIFIED) + """,
t AS (SELECT app_id, line_id, epoch(event_time) AS t, left(token, 2) AS kind, CAST(event_time AS DATE) AS event_date
      FROM dev WHERE event_time IS NOT NULL),
s AS (SELECT * FROM t WHERE kind = '@@'),
steps AS (
  SELECT s.line_id, c.t AS ct, c.line_id AS cl, s.t + 1800 AS until, s.app_id
  FROM s JOIN t c ON c.app_id = s.app_id AND c.kind = '##' AND (c.t > s.t OR (c.t = s.t AND c.line_id > s.line_id)) AND c.t <= s.t + 1800
),
viewed AS (
  SELECT DISTINCT k.line_id
  FROM steps k JOIN t p ON p.app_id = k.app_id AND p.kind = '!!' AND (p.t > k.ct OR (p.t = k.ct AND p.line_id > k.cl)) AND p.t <= k.until
)
SELECT event_date, count(DISTINCT app_id) AS searched,
       count(DISTINCT app_id) FILTER (WHERE line_id IN (SELECT line_id FROM steps)) AS opened_category,
       count(DISTINCT app_id) FILTER (WHERE line_id IN (SELECT line_id FROM viewed)) AS viewed_product
FROM s GROUP BY event_date"""

ACCOUNT_AT_EVENT_SQL = _with(_CLASSIFIED) + """,
near AS (
  SELECT line_id, app_id, user_id,
    last_value(user_id IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
    first_value(user_id IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY line_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM dev
)
SELECT line_id, app_id, coalesce(user_id, earlier, later) AS user_id,
       CASE WHEN user_id IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS basis
FROM near"""

FADING_INTERESTS_SQL = _with(_CLASSIFIED) + f"""
SELECT app_id, f8 AS category_code, count(*) AS events,
       sum(pow(0.5, (epoch(TIMESTAMP '2026-10-15 00:00:00') - epoch(event_time)) / 604800)) AS interest
FROM dev WHERE event_time < TIMESTAMP '2026-10-15 00:00:00' AND f8 <> '-' AND NOT {_blank('f8')}
GROUP BY app_id, f8"""

TRAFFIC_ANOMALIES_SQL = _with(_CLASSIFIED) + """,
t AS (SELECT date_trunc('hour', event_time) AS event_hour FROM dev WHERE event_time IS NOT NULL),
h AS (
  SELECT d.day + to_hours(CAST(o.h AS BIGINT)) AS event_hour, o.h, isodow(d.day) >= 6 AS weekend,
         (SELECT count(*) FROM t WHERE t.event_hour = d.day + to_hours(CAST(o.h AS BIGINT))) AS events
  FROM (SELECT DISTINCT CAST(event_hour AS DATE) AS day FROM t) d, range(24) o(h)
),
b AS (SELECT *, median(events) OVER (PARTITION BY h, weekend) AS baseline FROM h),
s AS (SELECT *, median(abs(events - baseline)) OVER (PARTITION BY h, weekend) AS spread FROM b)
SELECT event_hour, events, baseline, spread, abs(events - baseline) > 5 * greatest(spread, 1) AS unusual FROM s"""

VISITOR_LOOKUP_SQL = _with(_CLASSIFIED) + """
SELECT line_id, event_date, event_time, received_at, app_id, user_id, ip, kind, value FROM kinds
WHERE app_id IN (SELECT app_id FROM stored_profiles ORDER BY row_id DESC LIMIT 20)"""

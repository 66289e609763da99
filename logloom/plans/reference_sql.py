"""Reference SQL for DuckDB that states what some of the queries return.

Each constant is a DuckDB query over the input tables, registered as views
under their table names (``activity_log``, ``route_rule``, ...).  It shares
no code with the Spark queries: JSON is read with DuckDB's own functions.
Tests run both and compare the results.  ``REFERENCE_SQL`` maps query names
to their SQL.
"""

from __future__ import annotations


def _scalar(j: str, path: str) -> str:
    # Text of a string, number or boolean at a JSON path; NULL for objects, arrays, null.
    return (f"CASE WHEN json_type({j}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string({j}, '{path}') END")


def _s(j: str, dotted: str) -> str:
    # A dotted path in camelCase, else in all lower case.
    camel = "$." + dotted
    low = camel.lower()
    if low == camel:
        return _scalar(j, camel)
    return f"COALESCE({_scalar(j, camel)}, {_scalar(j, low)})"


def _first(j: str, *dotted: str) -> str:
    return "COALESCE(" + ", ".join(_s(j, d) for d in dotted) + ")"


def _id(text: str, seg: str) -> str:
    return f"NULLIF(regexp_extract({text}, '/{seg}/([^/]*)', 1), '')"


def _first_id(j: str, seg: str, *dotted: str) -> str:
    return "COALESCE(" + ", ".join(_id(_s(j, d), seg) for d in dotted) + ")"


def _day(ts: str) -> str:
    return f"strftime({ts} AT TIME ZONE 'UTC', '%Y-%m-%d')"


def _json(text: str) -> str:
    return f"TRY_CAST({text} AS JSON)"


def _is_object(text: str) -> str:
    return f"COALESCE(json_valid({text}) AND regexp_matches({text}, '^\\s*\\{{'), false)"


# Routed rows of the activity log with their parsed payload ``j``, method and product.
TAGGED = f"""
tagged AS (
  SELECT a.*, {_json('a.json_payload')} AS j,
         {_is_object('a.json_payload')} AS is_obj
  FROM activity_log a
),
tagged2 AS (
  SELECT t.*, CASE WHEN t.is_obj THEN {_s('t.j', 'logMetadata.methodName')} END AS method_name
  FROM tagged t
),
routed AS (
  SELECT t.*, r.product FROM tagged2 t
  JOIN route_rule r ON t.is_obj AND t.log_name = r.log_name AND t.method_name = r.method
)"""

# The assistant view: routed assistant rows plus the legacy history, with agent names.
ASSISTANT_VIEW = TAGGED + f""",
assistant_raw AS (
  SELECT timestamp, j FROM routed WHERE product = 'assistant'
  UNION ALL
  SELECT timestamp, {_json('json_payload')} AS j FROM legacy_search_log
),
flat AS (
  SELECT
    {_s('j', 'logMetadata.methodName')} AS methodName,
    {_s('j', 'userIamPrincipal')} AS userIamPrincipal,
    {_first('j', 'request.query.parts[0].text', 'request.query', 'request.userEvent.eventType')} AS userQuery,
    {_first_id('j', 'sessions', 'response.answer.name', 'request.userEvent.feedback.conversationInfo.session')} AS session_id,
    {_first_id('j', 'assistAnswers', 'response.answer.name')} AS answer_id,
    {_first_id('j', 'engines', 'request.name', 'request.parent', 'logMetadata.name', 'response.name')} AS engine_id,
    {_first('j', 'response.assistToken', 'response.attributionToken')} AS serviceAttributionToken,
    timestamp
  FROM assistant_raw
),
agent_rows AS (
  SELECT {_first_id('j', 'engines', 'request.name', 'response.name', 'request.parent')} AS engine_id,
         {_first('j', 'request.agent.displayName', 'response.displayName')} AS agent_display_name,
         timestamp
  FROM assistant_raw WHERE {_s('j', 'logMetadata.methodName')} = 'CreateAgent'
),
mappings AS (SELECT DISTINCT engine_id, agent_display_name FROM agent_rows),
assistant_logs AS (
  SELECT f.*, COALESCE(m.agent_display_name, f.engine_id) AS agent_display_name
  FROM flat f LEFT JOIN mappings m ON f.engine_id = m.engine_id
)"""

KPIS = f"""WITH {ASSISTANT_VIEW}
SELECT count(*) AS total_queries, count(DISTINCT userIamPrincipal) AS unique_users,
       count(DISTINCT session_id) AS total_sessions, count(DISTINCT engine_id) AS active_engines
FROM assistant_logs"""

TOP_USERS = f"""WITH {ASSISTANT_VIEW}
SELECT COALESCE(userIamPrincipal, 'Anonymous / Service') AS "user", count(*) AS count
FROM assistant_logs GROUP BY 1 ORDER BY count DESC, "user" COLLATE "C" ASC LIMIT 5"""

TOP_QUERIES = f"""WITH {ASSISTANT_VIEW}
SELECT userQuery AS query, count(*) AS count FROM assistant_logs
WHERE userQuery IS NOT NULL AND userQuery <> '' AND NOT starts_with(userQuery, '{{"')
GROUP BY 1 ORDER BY count DESC, query COLLATE "C" ASC LIMIT 8"""

DAILY_VOLUME = f"""WITH {ASSISTANT_VIEW}
SELECT {_day('timestamp')} AS date, count(*) AS count FROM assistant_logs
WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY date LIMIT 30"""

DAILY_VOLUME_LAST = f"""WITH {ASSISTANT_VIEW}
SELECT * FROM (SELECT {_day('timestamp')} AS date, count(*) AS count FROM assistant_logs
               WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY date DESC LIMIT 30) ORDER BY date"""

DAILY_SESSIONS = f"""WITH {ASSISTANT_VIEW}
SELECT {_day('timestamp')} AS date, count(DISTINCT session_id) AS sessions, count(*) AS entries
FROM assistant_logs WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY date"""

USER_DISPLAY_LABELS = f"""WITH {ASSISTANT_VIEW}
SELECT userIamPrincipal AS "user",
       COALESCE(NULLIF(split_part(userIamPrincipal, '@', 1), ''), userIamPrincipal) AS label,
       count(*) AS entries
FROM assistant_logs WHERE userIamPrincipal IS NOT NULL GROUP BY 1"""

AGENT_MAPPINGS = f"""WITH {ASSISTANT_VIEW}
SELECT engine_id, agent_display_name FROM mappings"""

LATEST_AGENT_NAMES = f"""WITH {ASSISTANT_VIEW}
SELECT engine_id, agent_display_name FROM (
  SELECT engine_id, agent_display_name,
         row_number() OVER (PARTITION BY engine_id
                            ORDER BY timestamp DESC NULLS LAST, agent_display_name COLLATE "C" DESC) AS rn
  FROM agent_rows WHERE engine_id IS NOT NULL AND agent_display_name IS NOT NULL)
WHERE rn = 1"""

ROUTING_SUMMARY = f"""WITH {TAGGED}
SELECT t.log_name, t.method_name AS method,
       CASE WHEN NOT t.is_obj THEN 'quarantined' WHEN r.product IS NOT NULL THEN 'routed' ELSE 'dropped' END AS outcome,
       r.product, count(*) AS rows
FROM tagged2 t LEFT JOIN route_rule r
  ON t.is_obj AND t.log_name = r.log_name AND t.method_name = r.method
GROUP BY ALL"""


def _int_attr(a: str, key: str) -> str:
    path = f'$."{key}"'
    return (f"CASE WHEN json_type({a}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({a}, '{path}') AS BIGINT) "
            f"WHEN json_type({a}, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string({a}, '{path}'), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({a}, '{path}') AS BIGINT) END")


SPAN_TOKENS_CTE = f"""
spans_parsed AS (SELECT s.*, {_json('s.attributes')} AS a FROM trace_span s),
span_tokens AS (
  SELECT trace_id, start_time,
         {_scalar('a', '$."gen_ai.conversation.id"')} AS conversation_id,
         {_scalar('a', '$."gen_ai.request.model"')} AS model,
         {_int_attr('a', 'gen_ai.usage.input_tokens')} AS input_tokens,
         {_int_attr('a', 'gen_ai.usage.output_tokens')} AS output_tokens
  FROM spans_parsed
  WHERE name LIKE 'generate_content%' AND json_type(a, '$."gen_ai.usage.input_tokens"') IS NOT NULL
)"""

SPAN_TOKENS = f"""WITH {SPAN_TOKENS_CTE}
SELECT * FROM span_tokens"""

_PARTS_TEXT = ("list_transform(list_filter(json_extract(j, '$.request.query.parts[*].text'), "
               "lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')), "
               "lambda x: json_extract_string(x, '$'))")

TOKEN_USAGE_CTE = TAGGED + "," + SPAN_TOKENS_CTE + f""",
prompt_rows AS (
  SELECT NULLIF(regexp_extract(trace, '([^/]*)$', 1), '') AS trace_id, timestamp,
         {_s('j', 'userIamPrincipal')} AS principal,
         COALESCE({_s('j', 'request.query.text')},
                  CASE WHEN len({_PARTS_TEXT}) > 0 THEN array_to_string({_PARTS_TEXT}, chr(10)) END) AS prompt
  FROM routed WHERE method_name = 'StreamAssist'
),
trace_prompts AS (
  SELECT u.trace_id, u.principal AS user_principal, p.prompt AS query_text FROM
    (SELECT trace_id, principal, row_number() OVER (PARTITION BY trace_id
            ORDER BY timestamp ASC NULLS LAST, principal COLLATE "C" ASC) AS rn
     FROM prompt_rows WHERE principal IS NOT NULL AND trace_id IS NOT NULL) u
  LEFT JOIN
    (SELECT trace_id, prompt, row_number() OVER (PARTITION BY trace_id
            ORDER BY timestamp ASC NULLS LAST, prompt COLLATE "C" ASC) AS rn
     FROM prompt_rows WHERE principal IS NOT NULL AND trace_id IS NOT NULL AND prompt IS NOT NULL) p
  ON u.trace_id = p.trace_id AND p.rn = 1
  WHERE u.rn = 1
),
token_usage AS (
  SELECT s.start_time, t.user_principal, t.query_text, s.conversation_id, s.model, s.input_tokens, s.output_tokens
  FROM span_tokens s LEFT JOIN trace_prompts t ON s.trace_id = t.trace_id
)"""

TRACE_PROMPTS = f"""WITH {TOKEN_USAGE_CTE}
SELECT trace_id, user_principal, query_text FROM trace_prompts"""

TOKEN_USAGE = f"""WITH {TOKEN_USAGE_CTE}
SELECT * FROM token_usage"""

TOKENS_BY_MODEL = f"""WITH {TOKEN_USAGE_CTE}
SELECT model, COALESCE(input_tokens, 0) AS input_tokens, COALESCE(output_tokens, 0) AS output_tokens,
       COALESCE(total_tokens, 0) AS total_tokens FROM (
  SELECT COALESCE(model, 'gemini-model') AS model, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
         CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
         CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
  FROM token_usage GROUP BY 1 ORDER BY total_tokens DESC NULLS LAST, model COLLATE "C" ASC LIMIT 5)"""

DAILY_TOKENS = f"""WITH {TOKEN_USAGE_CTE}
SELECT {_day('start_time')} AS date, CAST(COALESCE(sum(input_tokens + output_tokens), 0) AS BIGINT) AS total_tokens
FROM token_usage WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY date"""

TOKENS_BY_USER = f"""WITH {TOKEN_USAGE_CTE}
SELECT user_principal, model, count(*) AS calls, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
FROM token_usage GROUP BY 1, 2"""

TOKENS_BY_MODEL_DAY = f"""WITH {TOKEN_USAGE_CTE}
SELECT {_day('start_time')} AS date, model, count(*) AS calls, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens, CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens
FROM token_usage WHERE start_time IS NOT NULL GROUP BY 1, 2"""

SPAN_ATTRIBUTION_COVERAGE = f"""WITH {TOKEN_USAGE_CTE}
SELECT {_day('start_time')} AS date, count(*) AS calls,
       count(*) FILTER (WHERE user_principal IS NOT NULL) AS attributed,
       count(*) FILTER (WHERE query_text IS NOT NULL) AS with_prompt,
       count(*) FILTER (WHERE input_tokens IS NULL) AS no_input,
       count(*) FILTER (WHERE output_tokens IS NULL) AS no_output,
       count(*) FILTER (WHERE model IS NULL OR model = '') AS no_model
FROM token_usage WHERE start_time IS NOT NULL GROUP BY 1"""

TOP_USERS_BY_TOKENS = f"""WITH {TOKEN_USAGE_CTE}
SELECT user_principal, count(*) AS calls, CAST(COALESCE(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(COALESCE(sum(input_tokens + output_tokens), 0) AS BIGINT) AS total_tokens
FROM token_usage WHERE user_principal IS NOT NULL GROUP BY 1
ORDER BY total_tokens DESC, user_principal COLLATE "C" ASC LIMIT 10"""

INGEST_LAG_BY_DAY = f"""
SELECT {_day('timestamp')} AS date, count(*) AS entries,
       count(*) FILTER (WHERE epoch_us(receive_timestamp) - epoch_us(timestamp) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(receive_timestamp) - epoch_us(timestamp) > 86400000000) AS late_1d,
       CAST(floor(max(epoch_us(receive_timestamp) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM activity_log WHERE timestamp IS NOT NULL GROUP BY 1"""

_ARCHIVE_ENTRIES = f"""
archive_entries AS (
  SELECT object_name, line_number, TRY_CAST(line AS JSON) AS e FROM archive_line WHERE {_is_object('line')}
)"""

METHOD_COUNTS = f"""WITH {_ARCHIVE_ENTRIES}
SELECT {_s("json_extract(e, '$.jsonPayload')", 'logMetadata.methodName')} AS methodName, count(*) AS count
FROM archive_entries GROUP BY 1"""

METHOD_DAILY_COUNTS = f"""WITH {_ARCHIVE_ENTRIES}
SELECT {_day("TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ)")} AS date,
       {_s("json_extract(e, '$.jsonPayload')", 'logMetadata.methodName')} AS methodName, count(*) AS entries
FROM archive_entries GROUP BY 1, 2"""

_USER_EVENTS = TAGGED + f""",
user_events AS (
  SELECT timestamp, {_s('j', 'userIamPrincipal')} AS user_principal,
         {_s('j', 'request.userEvent.eventType')} AS event_type,
         {_s('j', 'request.userEvent.portalInfo.portalPageType')} AS page_type,
         {_s('j', 'request.userEvent.portalInfo.agentInfo.agentId')} AS agent_id,
         {_s('j', 'request.userEvent.searchInfo.searchQuery')} AS search_query,
         {_s('j', 'request.userEvent.feedback.feedbackType')} AS feedback_type,
         {_s('j', 'request.userEvent.feedback.llmModelVersion')} AS model_version,
         {_id(_s('j', 'request.userEvent.engine'), 'engines')} AS engine_id
  FROM routed WHERE method_name = 'WriteUserEvent'
)"""

EVENT_TYPE_COUNTS = f"""WITH {_USER_EVENTS}
SELECT event_type, feedback_type, count(*) AS events, count(DISTINCT user_principal) AS users
FROM user_events GROUP BY 1, 2"""

PAGE_VISITS = f"""WITH {_USER_EVENTS}
SELECT page_type, count(*) AS visits, count(DISTINCT user_principal) AS users,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM user_events WHERE event_type = 'view-category-page' GROUP BY 1"""

FEEDBACK_BY_ENGINE = f"""WITH {_USER_EVENTS}
SELECT engine_id, likes, dislikes, other, users,
       CASE WHEN likes + dislikes > 0 THEN likes / (likes + dislikes) END AS like_share FROM (
  SELECT engine_id, count(*) FILTER (WHERE feedback_type = 'LIKE') AS likes,
         count(*) FILTER (WHERE feedback_type = 'DISLIKE') AS dislikes,
         count(*) FILTER (WHERE feedback_type IS NULL OR feedback_type NOT IN ('LIKE', 'DISLIKE')) AS other,
         count(DISTINCT user_principal) AS users
  FROM user_events WHERE event_type = 'add-feedback' GROUP BY 1)"""

SEARCH_EVENT_QUERIES = f"""WITH {_USER_EVENTS}
SELECT search_query AS query, count(*) AS searches, count(DISTINCT user_principal) AS users
FROM user_events WHERE event_type = 'search' AND search_query IS NOT NULL AND search_query <> ''
GROUP BY 1 ORDER BY searches DESC, query COLLATE "C" ASC LIMIT 20"""

_NOTEBOOK_VIEW = TAGGED + f""",
notebook_logs AS (
  SELECT timestamp, {_s('j', 'logMetadata.methodName')} AS methodName,
         {_s('j', 'userIamPrincipal')} AS userIamPrincipal, {_s('j', 'request.userQuery')} AS userQuery
  FROM routed WHERE product = 'notebook'
)"""

NOTEBOOK_TOP_USERS = f"""WITH {_NOTEBOOK_VIEW}
SELECT COALESCE(userIamPrincipal, 'Anonymous / Service') AS "user", count(*) AS count,
       count(*) FILTER (WHERE userQuery IS NOT NULL AND userQuery <> '') AS queries
FROM notebook_logs GROUP BY 1 ORDER BY count DESC, "user" COLLATE "C" ASC LIMIT 5"""

NOTEBOOK_METHOD_DAILY_COUNTS = f"""WITH {_NOTEBOOK_VIEW}
SELECT {_day('timestamp')} AS date, methodName, count(*) AS entries, count(DISTINCT userIamPrincipal) AS users,
       count(*) FILTER (WHERE userQuery IS NOT NULL AND userQuery <> '') AS queries
FROM notebook_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

FAILED_ANSWERS_BY_DAY = f"""WITH {TAGGED}
SELECT {_day('timestamp')} AS date, method_name AS methodName, count(*) AS calls,
       count(*) FILTER (WHERE {_s('j', 'response.answer.state')} = 'FAILED') AS failed,
       count(*) FILTER (WHERE {_s('j', 'response.answer.state')} IS NULL) AS no_answer,
       count(*) FILTER (WHERE severity = 'ERROR') AS error_severity
FROM routed WHERE method_name IN ('StreamAssist', 'Assist') AND timestamp IS NOT NULL GROUP BY 1, 2"""

# The assistant view with one agent name per engine: the newest named creation entry.
LATEST_VIEW = ASSISTANT_VIEW + """,
latest_names AS (
  SELECT engine_id, agent_display_name FROM (
    SELECT engine_id, agent_display_name,
           row_number() OVER (PARTITION BY engine_id
                              ORDER BY timestamp DESC NULLS LAST, agent_display_name COLLATE "C" DESC) AS rn
    FROM agent_rows WHERE engine_id IS NOT NULL AND agent_display_name IS NOT NULL)
  WHERE rn = 1
),
latest_logs AS (
  SELECT f.*, COALESCE(n.agent_display_name, f.engine_id) AS agent_display_name
  FROM flat f LEFT JOIN latest_names n ON f.engine_id = n.engine_id
)"""

ENGINE_USAGE = f"""WITH {LATEST_VIEW}
SELECT engine_id, max(agent_display_name) AS agent_display_name, count(*) AS entries,
       count(DISTINCT userIamPrincipal) AS users, count(DISTINCT session_id) AS sessions,
       count(DISTINCT answer_id) AS answers, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM latest_logs GROUP BY engine_id"""

SESSION_SUMMARY = f"""WITH {LATEST_VIEW}
SELECT session_id,
       first(userIamPrincipal ORDER BY timestamp ASC NULLS LAST, userIamPrincipal COLLATE "C" ASC)
         FILTER (WHERE userIamPrincipal IS NOT NULL) AS user_principal,
       first(engine_id ORDER BY timestamp ASC NULLS LAST, engine_id COLLATE "C" ASC)
         FILTER (WHERE engine_id IS NOT NULL) AS engine_id,
       count(*) AS entries, count(DISTINCT answer_id) AS answers,
       count(*) FILTER (WHERE methodName = 'WriteUserEvent') AS feedback,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000) AS BIGINT) AS duration_seconds
FROM latest_logs WHERE session_id IS NOT NULL GROUP BY session_id"""

DAILY_NEW_USERS = f"""WITH {LATEST_VIEW},
firsts AS (SELECT userIamPrincipal, min(timestamp) AS first_ts FROM latest_logs
           WHERE userIamPrincipal IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1),
per_day AS (SELECT {_day('first_ts')} AS date, count(*) AS new_users FROM firsts GROUP BY 1)
SELECT date, new_users, CAST(sum(new_users) OVER (ORDER BY date) AS BIGINT) AS cumulative_users
FROM per_day ORDER BY date"""

TOP_QUERIES_PER_ENGINE = f"""WITH {LATEST_VIEW},
counts AS (
  SELECT engine_id, userQuery AS query, count(*) AS count FROM latest_logs
  WHERE engine_id IS NOT NULL AND userQuery IS NOT NULL AND userQuery <> '' AND NOT starts_with(userQuery, '{{"')
  GROUP BY 1, 2)
SELECT engine_id, CAST(rank AS INTEGER) AS rank, query, count FROM (
  SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY count DESC, query COLLATE "C" ASC) AS rank FROM counts)
WHERE rank <= 3"""

_BOTH_PRODUCTS = LATEST_VIEW + f""",
nb AS (
  SELECT timestamp, {_s('j', 'logMetadata.methodName')} AS methodName,
         {_s('j', 'userIamPrincipal')} AS userIamPrincipal
  FROM routed WHERE product = 'notebook'
),
both_products AS (
  SELECT 'assistant' AS product, userIamPrincipal, session_id, timestamp, methodName FROM latest_logs
  UNION ALL
  SELECT 'notebook', userIamPrincipal, NULL, timestamp, methodName FROM nb
)"""

DAILY_ACTIVE_USERS = f"""WITH {_BOTH_PRODUCTS}
SELECT {_day('timestamp')} AS date, product, count(DISTINCT userIamPrincipal) AS users, count(*) AS entries
FROM both_products WHERE timestamp IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT {_day('timestamp')}, 'all', count(DISTINCT userIamPrincipal), count(*)
FROM both_products WHERE timestamp IS NOT NULL GROUP BY 1"""

USER_ACTIVITY_PROFILE = f"""WITH {_BOTH_PRODUCTS},
method_counts AS (
  SELECT userIamPrincipal, methodName, count(*) AS n FROM both_products
  WHERE userIamPrincipal IS NOT NULL AND methodName IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT userIamPrincipal, methodName FROM (
    SELECT *, row_number() OVER (PARTITION BY userIamPrincipal ORDER BY n DESC, methodName COLLATE "C" ASC) AS rn
    FROM method_counts) WHERE rn = 1)
SELECT b.userIamPrincipal AS "user",
       count(*) FILTER (WHERE product = 'assistant') AS assistant_entries,
       count(*) FILTER (WHERE product = 'notebook') AS notebook_entries,
       count(DISTINCT session_id) AS sessions, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       any_value(t.methodName) AS top_method
FROM both_products b LEFT JOIN top t ON b.userIamPrincipal = t.userIamPrincipal
WHERE b.userIamPrincipal IS NOT NULL GROUP BY 1"""

RECENT_ACTIVITY = f"""WITH {ASSISTANT_VIEW}
SELECT "user", query, timestamp FROM (
  SELECT COALESCE(userIamPrincipal, 'Anonymous') AS "user", COALESCE(userQuery, methodName) AS query,
         strftime(timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS timestamp, timestamp AS ts
  FROM assistant_logs)
ORDER BY timestamp DESC NULLS LAST, ts DESC NULLS LAST, "user" COLLATE "C" ASC, query COLLATE "C" ASC LIMIT 5"""

RECENT_ACTIVITY_BY_TIME = f"""WITH {ASSISTANT_VIEW}
SELECT "user", query, timestamp FROM (
  SELECT COALESCE(userIamPrincipal, 'Anonymous') AS "user", COALESCE(userQuery, methodName) AS query,
         strftime(timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS timestamp, timestamp AS ts
  FROM assistant_logs)
ORDER BY ts DESC NULLS LAST, "user" COLLATE "C" ASC, query COLLATE "C" ASC LIMIT 5"""

ROUTE_ACTIVITY_LOGS = f"""WITH {TAGGED}
SELECT product, lower(method_name) AS method, count(*) AS rows FROM routed GROUP BY 1, 2"""

ARCHIVE_ACTIVITY_LOGS = f"""WITH {TAGGED}
SELECT date_trunc('hour', receive_timestamp) AS hour, count(*) AS entries
FROM tagged WHERE is_obj AND log_name IN (SELECT log_name FROM route_rule) GROUP BY 1"""

ASSISTANT_SOURCE_UNION = f"""WITH {TAGGED}
SELECT 'routed' AS source, lower(method_name) AS method, timestamp, json_payload FROM routed WHERE product = 'assistant'
UNION ALL
SELECT 'legacy', 'search', timestamp, json_payload FROM legacy_search_log"""

UPSERT_DAILY_VOLUME = f"""WITH {TAGGED}
SELECT {_day('timestamp')} AS date, count(*) AS count,
       count(DISTINCT {_day('receive_timestamp')}) AS batches
FROM routed WHERE product = 'assistant' AND timestamp IS NOT NULL GROUP BY 1"""

UPSERT_AGENT_NAMES = f"""WITH {TAGGED},
named AS (
  SELECT {_first_id('j', 'engines', 'request.name', 'response.name', 'request.parent')} AS engine_id,
         {_first('j', 'request.agent.displayName', 'response.displayName')} AS agent_display_name,
         timestamp
  FROM routed WHERE method_name = 'CreateAgent')
SELECT engine_id, agent_display_name, timestamp AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY engine_id
                               ORDER BY timestamp DESC, agent_display_name COLLATE "C" DESC) AS rn
  FROM named WHERE engine_id IS NOT NULL AND agent_display_name IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1"""

STREAM_DAILY_VOLUME = f"""WITH {TAGGED}
SELECT {_day('timestamp')} AS date, product, count(*) AS entries
FROM routed WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

MATERIALIZE_VIEWS = f"""WITH {ASSISTANT_VIEW}, {SPAN_TOKENS_CTE.strip()}, {_ARCHIVE_ENTRIES.strip()}
SELECT 'assistant_logs' AS view, count(*) AS rows FROM assistant_logs
UNION ALL SELECT 'notebook_logs', count(*) FROM routed WHERE product = 'notebook'
UNION ALL SELECT 'archive_logs', count(*) FROM archive_entries
UNION ALL SELECT 'token_usage', count(*) FROM span_tokens"""

LATEST_TOKEN_USAGE = f"""WITH {TOKEN_USAGE_CTE}
SELECT * FROM token_usage
ORDER BY start_time DESC, user_principal COLLATE "C" ASC NULLS FIRST, query_text COLLATE "C" ASC NULLS FIRST,
         conversation_id COLLATE "C" ASC NULLS FIRST, model COLLATE "C" ASC NULLS FIRST,
         input_tokens ASC NULLS FIRST, output_tokens ASC NULLS FIRST
LIMIT 5"""

_FULL_TEXT = (f"COALESCE({_s('j', 'request.query.text')}, "
              f"CASE WHEN len({_PARTS_TEXT}) > 0 THEN array_to_string({_PARTS_TEXT}, chr(10)) END)")

FULL_PROMPTS = f"""WITH {TAGGED}
SELECT insert_id, timestamp, method_name AS methodName,
       {_first('j', 'request.query.parts[0].text', 'request.query')} AS first_part,
       {_FULL_TEXT} AS full_prompt,
       CAST(CASE WHEN json_type(j, '$.request.query.parts') = 'ARRAY' THEN json_array_length(j, '$.request.query.parts') END
            AS INTEGER) AS parts
FROM routed WHERE method_name IN ('StreamAssist', 'Assist')"""

CONVERSATION_TOKENS = f"""WITH {SPAN_TOKENS_CTE}
SELECT conversation_id, count(*) AS calls, count(DISTINCT trace_id) AS traces,
       CAST(sum(input_tokens) AS BIGINT) AS input_tokens, CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       min(start_time) AS first_call, max(start_time) AS last_call,
       COALESCE(list_sort(list_distinct(list(model) FILTER (WHERE model IS NOT NULL))), []) AS models
FROM span_tokens WHERE conversation_id IS NOT NULL GROUP BY 1"""

ACTIVITY_LOG_QUALITY = f"""WITH tagged AS (
  SELECT a.*, {_json('a.json_payload')} AS j, {_is_object('a.json_payload')} AS is_obj FROM activity_log a),
principal AS (
  SELECT *, COALESCE(json_type(j, '$.userIamPrincipal'), json_type(j, '$.useriamprincipal')) AS ptype FROM tagged)
SELECT * FROM (VALUES
  ('payload_not_object', (SELECT count(*) FROM tagged WHERE NOT is_obj)),
  ('timestamp_null', (SELECT count(*) FROM tagged WHERE timestamp IS NULL)),
  ('trace_unparseable', (SELECT count(*) FROM tagged WHERE trace IS NOT NULL AND regexp_extract(trace, '([^/]*)$', 1) = '')),
  ('no_principal', (SELECT count(*) FROM principal WHERE is_obj AND ptype IS DISTINCT FROM 'VARCHAR')),
  ('repeated_insert_id', (SELECT count(insert_id) - count(DISTINCT insert_id) FROM tagged)),
  ('late_arrival', (SELECT count(*) FROM tagged WHERE epoch_us(receive_timestamp) - epoch_us(timestamp) > 86400000000))
) AS t("check", rows)"""

def _int_at(j: str, dotted: str) -> str:
    # A JSON integer, or a string of an optional sign and digits, at a path in either spelling.
    camel = "$." + dotted
    parts = []
    for path in (camel, camel.lower()):
        parts.append(f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({j}, '{path}') AS BIGINT) "
                     f"WHEN json_type({j}, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, '{path}'), '[+-]?[0-9]+') "
                     f"THEN TRY_CAST(json_extract_string({j}, '{path}') AS BIGINT) END")
    return "COALESCE(" + ", ".join(parts) + ")"


_USER_EVENTS_FULL = TAGGED + f""",
ue AS (
  SELECT timestamp, {_s('j', 'userIamPrincipal')} AS user_principal,
         {_s('j', 'request.userEvent.eventType')} AS event_type,
         {_id(_s('j', 'request.userEvent.engine'), 'engines')} AS engine_id,
         {_s('j', 'request.userEvent.portalInfo.agentInfo.agentId')} AS agent_id,
         {_s('j', 'request.userEvent.feedback.feedbackType')} AS feedback_type,
         {_s('j', 'request.userEvent.feedback.comment')} AS comment,
         {_s('j', 'request.userEvent.feedback.llmModelVersion')} AS model_version,
         {_id(_s('j', 'request.userEvent.feedback.conversationInfo.session'), 'sessions')} AS feedback_session_id,
         COALESCE(json_extract(j, '$.request.userEvent.feedback.reasons'),
                  json_extract(j, '$.request.userevent.feedback.reasons')) AS reasons_json,
         COALESCE(json_extract(j, '$.request.userEvent.documents'), json_extract(j, '$.request.userevent.documents')) AS docs_json,
         TRY_CAST({_s('j', 'request.userEvent.eventTime')} AS TIMESTAMPTZ) AS event_time,
         {_s('j', 'request.userEvent.userPseudoId')} AS user_pseudo_id,
         {_s('j', 'request.userEvent.portalInfo.portalPageType')} AS page_type,
         {_s('j', 'request.userEvent.searchInfo.searchQuery')} AS search_query,
         {_int_at('j', 'request.userEvent.searchInfo.offset')} AS search_offset,
         {_s('j', 'request.userEvent.userInfo.userAgent')} AS user_agent
  FROM routed WHERE method_name = 'WriteUserEvent'
),
user_events AS (
  SELECT *,
    CASE WHEN json_type(reasons_json) = 'ARRAY' THEN
      list_transform(json_extract(reasons_json, '$[*]'),
        lambda x: CASE WHEN json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')
                       THEN json_extract_string(x, '$') END) END AS reasons,
    CASE WHEN json_type(docs_json) = 'ARRAY' THEN
      list_transform(json_extract(docs_json, '$[*]'),
        lambda x: CASE WHEN json_type(x, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')
                       THEN json_extract_string(x, '$.name') END) END AS documents
  FROM ue
)"""

FEEDBACK_BY_MODEL_VERSION = f"""WITH {_USER_EVENTS_FULL}
SELECT model_version, count(*) FILTER (WHERE feedback_type = 'LIKE') AS likes,
       count(*) FILTER (WHERE feedback_type = 'DISLIKE') AS dislikes,
       count(*) FILTER (WHERE comment IS NOT NULL AND regexp_matches(comment, '\\S')) AS with_comment,
       count(DISTINCT feedback_session_id) AS sessions
FROM user_events WHERE event_type = 'add-feedback' GROUP BY 1"""

FEEDBACK_REASONS = f"""WITH {_USER_EVENTS_FULL},
numbered AS (SELECT row_number() OVER () AS rid, feedback_type, reasons FROM user_events
             WHERE event_type = 'add-feedback' AND reasons IS NOT NULL),
mentions AS (SELECT rid, feedback_type, unnest(reasons) AS reason FROM numbered)
SELECT feedback_type, reason, count(*) AS mentions, count(DISTINCT rid) AS events
FROM mentions WHERE reason IS NOT NULL GROUP BY 1, 2"""

SEARCH_DOCUMENTS = f"""WITH {_USER_EVENTS_FULL},
numbered AS (SELECT row_number() OVER () AS rid, engine_id, documents FROM user_events
             WHERE event_type = 'search' AND documents IS NOT NULL),
appearances AS (SELECT rid, engine_id, unnest(documents) AS document FROM numbered)
SELECT document, count(*) AS appearances, count(DISTINCT rid) AS searches, count(DISTINCT engine_id) AS engines
FROM appearances WHERE document IS NOT NULL GROUP BY 1
ORDER BY appearances DESC, document COLLATE "C" ASC LIMIT 20"""

DISLIKE_COMMENTS = f"""WITH {_USER_EVENTS_FULL}
SELECT timestamp, user_principal, engine_id, feedback_session_id, model_version, reasons, comment
FROM user_events WHERE event_type = 'add-feedback' AND feedback_type = 'DISLIKE'
  AND comment IS NOT NULL AND regexp_matches(comment, '\\S')"""

AGENT_VISITS = f"""WITH {_USER_EVENTS_FULL},
names AS (
  SELECT {_id(_s('j', 'response.name'), 'agents')} AS agent_id,
         {_first('j', 'request.agent.displayName', 'response.displayName')} AS name, timestamp
  FROM routed WHERE method_name IN ('CreateAgent', 'UpdateAgent')),
latest AS (
  SELECT agent_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY timestamp DESC NULLS LAST, name COLLATE "C" DESC) AS rn
    FROM names WHERE agent_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1)
SELECT v.agent_id, l.name AS agent_name, count(*) AS visits, count(DISTINCT v.user_principal) AS users
FROM user_events v LEFT JOIN latest l ON v.agent_id = l.agent_id
WHERE v.event_type = 'view-category-page' AND v.agent_id IS NOT NULL GROUP BY v.agent_id, l.name"""

RATED_ANSWERS = f"""WITH {TAGGED},
feedback AS (
  SELECT timestamp AS feedback_time, {_s('j', 'request.userEvent.feedback.feedbackType')} AS feedback_type,
         {_s('j', 'userIamPrincipal')} AS rater,
         {_s('j', 'request.userEvent.feedback.conversationInfo.assistToken')} AS token
  FROM routed WHERE method_name = 'WriteUserEvent' AND {_s('j', 'request.userEvent.eventType')} = 'add-feedback'),
answers AS (
  SELECT {_s('j', 'response.assistToken')} AS token, timestamp AS answer_time, insert_id,
         {_s('j', 'userIamPrincipal')} AS answer_user,
         {_first('j', 'request.query.parts[0].text', 'request.query', 'request.userEvent.eventType')} AS prompt,
         {_first_id('j', 'engines', 'request.name', 'request.parent', 'logMetadata.name', 'response.name')} AS engine_id
  FROM routed WHERE method_name IN ('StreamAssist', 'Assist')),
first_answer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY token ORDER BY answer_time ASC NULLS LAST, insert_id COLLATE "C" ASC) AS rn
                 FROM answers WHERE token IS NOT NULL) WHERE rn = 1)
SELECT f.feedback_time, f.feedback_type, f.rater, a.answer_time, a.answer_user, a.prompt, a.engine_id
FROM feedback f JOIN first_answer a ON f.token = a.token WHERE f.token IS NOT NULL"""

SEARCH_USAGE_BY_ENGINE = f"""WITH {LATEST_VIEW},
serving AS (
  SELECT timestamp, {_s('j', 'logMetadata.methodName')} AS methodName, {_s('j', 'userIamPrincipal')} AS userIamPrincipal,
         {_first('j', 'response.assistToken', 'response.attributionToken')} AS token,
         COALESCE({_id(_s('j', 'request.servingConfig'), 'engines')},
                  {_first_id('j', 'engines', 'request.name', 'request.parent', 'logMetadata.name', 'response.name')}) AS engine
  FROM assistant_raw)
SELECT {_day('timestamp')} AS date, engine AS engine_id, methodName, count(*) AS calls,
       count(DISTINCT userIamPrincipal) AS users, count(token) AS with_token
FROM serving WHERE methodName IN ('Search', 'AnswerQuery') AND timestamp IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_ARCHIVE_VOLUME = f"""WITH lines AS (
  SELECT object_name, line,
         TRY_CAST(regexp_replace(object_name, '.*(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/(\\d{{2}})[^/]*$', '\\1-\\2-\\3 \\4:00:00+00')
                  AS TIMESTAMPTZ) AS hour,
         {_is_object('line')} AS ok,
         CASE WHEN {_is_object('line')} THEN {_scalar('TRY_CAST(line AS JSON)', '$.insertId')} END AS insert_id
  FROM archive_line),
firsts AS (SELECT insert_id, min(hour) AS first_hour FROM lines WHERE ok AND insert_id IS NOT NULL GROUP BY 1)
SELECT l.hour, count(DISTINCT object_name) AS files, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE ok AND l.hour > f.first_hour) AS repeated
FROM lines l LEFT JOIN firsts f ON l.insert_id = f.insert_id GROUP BY l.hour"""

ARCHIVE_VS_STREAM_RECONCILIATION = f"""WITH {TAGGED}, {_ARCHIVE_ENTRIES.strip()},
sides AS (
  SELECT insert_id, timestamp, method_name AS methodName, 0 AS side FROM tagged2
  WHERE is_obj AND log_name IN (SELECT log_name FROM route_rule)
  UNION ALL
  SELECT {_scalar('e', '$.insertId')}, TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ),
         {_s("json_extract(e, '$.jsonPayload')", 'logMetadata.methodName')}, 1
  FROM archive_entries
),
placed AS (
  SELECT insert_id,
         first(timestamp ORDER BY side, timestamp ASC NULLS LAST, methodName COLLATE "C" ASC NULLS FIRST) AS ts,
         first(methodName ORDER BY side, timestamp ASC NULLS LAST, methodName COLLATE "C" ASC NULLS FIRST) AS methodName,
         bool_or(side = 1) AS in_archive, bool_or(side = 0) AS in_log
  FROM sides WHERE insert_id IS NOT NULL GROUP BY insert_id
)
SELECT {_day('ts')} AS date, methodName, count(*) FILTER (WHERE in_archive) AS archived,
       count(*) FILTER (WHERE in_log) AS logged, count(*) FILTER (WHERE in_archive AND in_log) AS both
FROM placed GROUP BY 1, 2"""

_TRACE_ROOTS = """
nodes AS (SELECT trace_id, span_id, any_value(parent_span_id) AS parent_span_id, any_value(name) AS name
          FROM trace_span GROUP BY 1, 2),
links AS (SELECT n.trace_id, n.span_id, p.span_id AS parent FROM nodes n
          LEFT JOIN nodes p ON n.trace_id = p.trace_id AND n.parent_span_id = p.span_id),
walk AS (
  SELECT trace_id, span_id, span_id AS cur, 0 AS depth, [span_id] AS seen, false AS cycle FROM links
  UNION ALL
  SELECT w.trace_id, w.span_id, l.parent, w.depth + 1, list_append(w.seen, l.parent), list_contains(w.seen, l.parent)
  FROM walk w JOIN links l ON w.trace_id = l.trace_id AND w.cur = l.span_id
  WHERE l.parent IS NOT NULL AND NOT w.cycle
),
ends AS (
  SELECT trace_id, span_id, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(cycle) AS cycle
  FROM walk GROUP BY 1, 2
),
roots AS (
  SELECT e.trace_id, e.span_id, CASE WHEN NOT e.cycle THEN e.cur END AS root_span_id,
         CASE WHEN NOT e.cycle THEN n.name END AS root_name, CAST(CASE WHEN NOT e.cycle THEN e.depth END AS INTEGER) AS depth
  FROM ends e LEFT JOIN nodes n ON e.trace_id = n.trace_id AND e.cur = n.span_id
)"""

TRACE_ROOT_SPANS = f"""WITH RECURSIVE {_TRACE_ROOTS.strip()}
SELECT trace_id, span_id, root_span_id, root_name, depth FROM roots"""

ROOT_SPAN_TOKENS = f"""WITH RECURSIVE {_TRACE_ROOTS.strip()},
spans_parsed AS (SELECT s.*, {_json('s.attributes')} AS a
                 FROM (SELECT * FROM trace_span QUALIFY row_number() OVER (PARTITION BY trace_id, span_id) = 1) s),
calls AS (
  SELECT trace_id, span_id, {_int_attr('a', 'gen_ai.usage.input_tokens')} AS input_tokens,
         {_int_attr('a', 'gen_ai.usage.output_tokens')} AS output_tokens
  FROM spans_parsed WHERE name LIKE 'generate_content%' AND json_type(a, '$."gen_ai.usage.input_tokens"') IS NOT NULL
)
SELECT r.trace_id, r.root_span_id, any_value(r.root_name) AS root_name, count(*) AS model_calls,
       CAST(sum(c.input_tokens) AS BIGINT) AS input_tokens, CAST(sum(c.output_tokens) AS BIGINT) AS output_tokens,
       max(r.depth) AS max_depth
FROM calls c JOIN roots r ON c.trace_id = r.trace_id AND c.span_id = r.span_id
WHERE r.root_span_id IS NOT NULL GROUP BY 1, 2"""

USER_EVENTS = f"""WITH {_USER_EVENTS_FULL}
SELECT timestamp, user_principal, event_type, event_time, engine_id, user_pseudo_id, page_type, agent_id,
       search_query, search_offset, documents, feedback_type, comment, model_version, reasons,
       feedback_session_id, user_agent
FROM user_events"""

REFERENCE_SQL = {
    "kpis": KPIS,
    "top_users": TOP_USERS,
    "top_queries": TOP_QUERIES,
    "daily_volume": DAILY_VOLUME,
    "daily_volume_last": DAILY_VOLUME_LAST,
    "daily_sessions": DAILY_SESSIONS,
    "user_display_labels": USER_DISPLAY_LABELS,
    "agent_mappings": AGENT_MAPPINGS,
    "latest_agent_names": LATEST_AGENT_NAMES,
    "routing_summary": ROUTING_SUMMARY,
    "span_tokens": SPAN_TOKENS,
    "trace_prompts": TRACE_PROMPTS,
    "token_usage": TOKEN_USAGE,
    "tokens_by_model": TOKENS_BY_MODEL,
    "daily_tokens": DAILY_TOKENS,
    "tokens_by_user": TOKENS_BY_USER,
    "tokens_by_model_day": TOKENS_BY_MODEL_DAY,
    "span_attribution_coverage": SPAN_ATTRIBUTION_COVERAGE,
    "top_users_by_tokens": TOP_USERS_BY_TOKENS,
    "ingest_lag_by_day": INGEST_LAG_BY_DAY,
    "method_counts": METHOD_COUNTS,
    "method_daily_counts": METHOD_DAILY_COUNTS,
    "event_type_counts": EVENT_TYPE_COUNTS,
    "page_visits": PAGE_VISITS,
    "feedback_by_engine": FEEDBACK_BY_ENGINE,
    "search_event_queries": SEARCH_EVENT_QUERIES,
    "notebook_top_users": NOTEBOOK_TOP_USERS,
    "notebook_method_daily_counts": NOTEBOOK_METHOD_DAILY_COUNTS,
    "failed_answers_by_day": FAILED_ANSWERS_BY_DAY,
    "engine_usage": ENGINE_USAGE,
    "session_summary": SESSION_SUMMARY,
    "daily_new_users": DAILY_NEW_USERS,
    "top_queries_per_engine": TOP_QUERIES_PER_ENGINE,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "user_activity_profile": USER_ACTIVITY_PROFILE,
    "recent_activity": RECENT_ACTIVITY,
    "recent_activity_by_time": RECENT_ACTIVITY_BY_TIME,
    "route_activity_logs": ROUTE_ACTIVITY_LOGS,
    "archive_activity_logs": ARCHIVE_ACTIVITY_LOGS,
    "assistant_source_union": ASSISTANT_SOURCE_UNION,
    "upsert_daily_volume": UPSERT_DAILY_VOLUME,
    "upsert_agent_names": UPSERT_AGENT_NAMES,
    "materialize_views": MATERIALIZE_VIEWS,
    "latest_token_usage": LATEST_TOKEN_USAGE,
    "full_prompts": FULL_PROMPTS,
    "conversation_tokens": CONVERSATION_TOKENS,
    "activity_log_quality": ACTIVITY_LOG_QUALITY,
    "feedback_by_model_version": FEEDBACK_BY_MODEL_VERSION,
    "feedback_reasons": FEEDBACK_REASONS,
    "search_documents": SEARCH_DOCUMENTS,
    "dislike_comments": DISLIKE_COMMENTS,
    "agent_visits": AGENT_VISITS,
    "rated_answers": RATED_ANSWERS,
    "search_usage_by_engine": SEARCH_USAGE_BY_ENGINE,
    "hourly_archive_volume": HOURLY_ARCHIVE_VOLUME,
    "archive_vs_stream_reconciliation": ARCHIVE_VS_STREAM_RECONCILIATION,
    "trace_root_spans": TRACE_ROOT_SPANS,
    "root_span_tokens": ROOT_SPAN_TOKENS,
    "user_events": USER_EVENTS,
}


def _strict(j: str, *paths: str) -> str:
    # Exactly the given spellings, in order.
    return "COALESCE(" + ", ".join(_scalar(j, "$." + p) for p in paths) + ")"


def _strict_id(j: str, seg: str, *paths: str) -> str:
    return "COALESCE(" + ", ".join(_id(_scalar(j, "$." + p), seg) for p in paths) + ")"


_VIEW_COLUMNS = f"""
    CAST(json_extract(j, '$.request') AS VARCHAR) AS request,
    CAST(json_extract(j, '$.response') AS VARCHAR) AS response,
    {_s('j', 'logMetadata.serviceLabel')} AS serviceLabel,
    {_s('j', 'logMetadata.methodName')} AS methodName,
    {_s('j', 'userIamPrincipal')} AS userIamPrincipal"""

_FULL_FLAT = f"""
full_flat AS (
  SELECT {_VIEW_COLUMNS},
    {_first('j', 'request.query.parts[0].text', 'request.query', 'request.userEvent.eventType')} AS userQuery,
    {_s('j', 'serviceTextReply')} AS serviceTextReply,
    {_first('j', 'response.assistToken', 'response.attributionToken')} AS serviceAttributionToken,
    {_s('j', 'logMetadata.serviceName')} AS serviceName,
    {_first_id('j', 'sessions', 'response.answer.name', 'request.userEvent.feedback.conversationInfo.session')} AS session_id,
    {_first_id('j', 'assistAnswers', 'response.answer.name')} AS answer_id,
    {_first_id('j', 'engines', 'request.name', 'request.parent', 'logMetadata.name', 'response.name')} AS engine_id,
    timestamp
  FROM assistant_raw
)"""

ASSISTANT_LOGS_ROWS = f"""WITH {ASSISTANT_VIEW}, {_FULL_FLAT.strip()}
SELECT f.*, COALESCE(m.agent_display_name, f.engine_id) AS agent_display_name
FROM full_flat f LEFT JOIN mappings m ON f.engine_id = m.engine_id"""

ASSISTANT_LOGS_LATEST_NAME_ROWS = f"""WITH {LATEST_VIEW}, {_FULL_FLAT.strip()}
SELECT f.*, COALESCE(n.agent_display_name, f.engine_id) AS agent_display_name
FROM full_flat f LEFT JOIN latest_names n ON f.engine_id = n.engine_id"""

ASSISTANT_LOGS_STRICT_KEYS_ROWS = f"""WITH {TAGGED},
assistant_raw AS (
  SELECT timestamp, j FROM routed WHERE product = 'assistant'
  UNION ALL
  SELECT timestamp, {_json('json_payload')} FROM legacy_search_log
),
strict_flat AS (
  SELECT
    CAST(json_extract(j, '$.request') AS VARCHAR) AS request,
    CAST(json_extract(j, '$.response') AS VARCHAR) AS response,
    {_strict('j', 'logmetadata.servicelabel', 'logMetadata.serviceLabel')} AS serviceLabel,
    {_strict('j', 'logmetadata.methodname', 'logMetadata.methodName')} AS methodName,
    {_strict('j', 'useriamprincipal', 'userIamPrincipal')} AS userIamPrincipal,
    {_strict('j', 'request.query.parts[0].text', 'request.query', 'request.userEvent.eventType')} AS userQuery,
    {_strict('j', 'servicetextreply', 'serviceTextReply')} AS serviceTextReply,
    {_strict('j', 'response.assisttoken', 'response.attributiontoken', 'response.assistToken')} AS serviceAttributionToken,
    {_strict('j', 'logmetadata.servicename', 'logMetadata.serviceName')} AS serviceName,
    {_strict_id('j', 'sessions', 'response.answer.name', 'request.userEvent.feedback.conversationInfo.session')} AS session_id,
    {_strict_id('j', 'assistAnswers', 'response.answer.name')} AS answer_id,
    {_strict_id('j', 'engines', 'request.name', 'request.parent', 'logMetadata.name', 'response.name')} AS engine_id,
    timestamp
  FROM assistant_raw
),
strict_mappings AS (
  SELECT DISTINCT {_strict_id('j', 'engines', 'request.name', 'response.name', 'request.parent')} AS engine_id,
         {_strict('j', 'request.agent.displayname', 'request.agent.displayName', 'response.displayname', 'response.displayName')}
           AS agent_display_name
  FROM assistant_raw WHERE {_strict('j', 'logmetadata.methodname', 'logMetadata.methodName')} = 'CreateAgent'
)
SELECT f.*, COALESCE(m.agent_display_name, f.engine_id) AS agent_display_name
FROM strict_flat f LEFT JOIN strict_mappings m ON f.engine_id = m.engine_id"""

NOTEBOOK_LOGS_ROWS = f"""WITH {TAGGED}
SELECT {_VIEW_COLUMNS},
    {_s('j', 'request.userQuery')} AS userQuery,
    {_s('j', 'serviceTextReply')} AS serviceTextReply,
    CAST(NULL AS VARCHAR) AS serviceAttributionToken,
    {_s('j', 'logMetadata.serviceName')} AS serviceName,
    timestamp
FROM routed WHERE product = 'notebook'"""

ARCHIVE_LOGS_ROWS = f"""WITH {_ARCHIVE_ENTRIES.strip()},
entries AS (SELECT TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS timestamp,
                   json_extract(e, '$.jsonPayload') AS j FROM archive_entries)
SELECT {_VIEW_COLUMNS},
    {_first('j', 'request.query.parts[0].text', 'request.query')} AS userQuery,
    {_s('j', 'serviceTextReply')} AS serviceTextReply,
    {_first('j', 'response.assistToken', 'response.attributionToken')} AS serviceAttributionToken,
    {_s('j', 'logMetadata.serviceName')} AS serviceName,
    {_first_id('j', 'sessions', 'response.answer.name')} AS session_id,
    {_first_id('j', 'assistAnswers', 'response.answer.name')} AS answer_id,
    {_first_id('j', 'engines', 'request.name', 'request.servingConfig')} AS engine_id,
    timestamp
FROM entries"""

# Views whose columns hold JSON text: equal when the JSON values are equal.
JSON_VIEW_SQL = {
    "assistant_logs": (ASSISTANT_LOGS_ROWS, ["request", "response"]),
    "assistant_logs_latest_name": (ASSISTANT_LOGS_LATEST_NAME_ROWS, ["request", "response"]),
    "assistant_logs_strict_keys": (ASSISTANT_LOGS_STRICT_KEYS_ROWS, ["request", "response"]),
    "notebook_logs": (NOTEBOOK_LOGS_ROWS, ["request", "response"]),
    "archive_logs": (ARCHIVE_LOGS_ROWS, ["request", "response"]),
}

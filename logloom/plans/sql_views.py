"""The four views in the catalogue, for people who work in SQL.

They are stored as SQL text over the folders of the stored tables.  Each query
lists these folders anew, so entries, methods and agent names that arrive later
show up without publishing the views again.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from logloom.functions import json as J
from logloom.operators import tokens, views
from logloom.session import use_utc

ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$"


def _sql(*columns: Column) -> str:
    """The SQL text of columns that are made of SQL expressions."""
    return ", ".join(c._jc.node().sql() for c in columns)


def _parsed(text: str) -> str:
    """JSON text as a variant, once per row; NULL unless it is one whole value."""
    return f"""explode(transform(array(try_parse_json(concat('[', {text}, ',"#end"]'))), v -> CASE
        WHEN try_variant_get(v, '$[1]', 'string') = '#end' AND try_variant_get(v, '$[2]', 'variant') IS NULL
        THEN try_variant_get(v, '$[0]', 'variant') END))"""


def _scalar(v: str, key: str) -> str:
    return f"""CASE WHEN schema_of_variant(variant_get({v}, '{key}', 'variant')) NOT RLIKE '^(OBJECT|ARRAY)'
        THEN try_variant_get({v}, '{key}', 'string') END"""


def _whole_number(v: str, key: str) -> str:
    return f"""CASE WHEN schema_of_variant(variant_get({v}, '{key}', 'variant')) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'STRING')
        AND try_variant_get({v}, '{key}', 'string') RLIKE '^[+-]?[0-9]+$'
        THEN try_cast(try_variant_get({v}, '{key}', 'string') AS BIGINT) END"""


def _routed(path: str, where: str) -> str:
    return f"SELECT timestamp, trace, {_parsed('json_payload')} AS payload FROM parquet.`{path}` WHERE outcome = 'routed' AND {where}"


def assistant_logs_sql(routed: str, legacy: str) -> str:
    """The assistant view over the routed table and the legacy history."""
    engine = J.first_resource_id("payload", ["request.name", "response.name", "request.parent"], "engines")
    name = J.first_text("payload", ["request.agent.displayName", "response.displayName"])
    return f"""
        WITH entries AS ({_routed(routed, "product = 'assistant'")}
            UNION ALL SELECT timestamp, trace, {_parsed('json_payload')} AS payload FROM parquet.`{legacy}`),
        flat AS (SELECT {_sql(*views.assistant_columns())}, timestamp FROM entries),
        names AS (SELECT DISTINCT {_sql(engine)} AS engine, {_sql(name)} AS name
            FROM ({_routed(routed, "product = 'assistant' AND method = 'createagent'")}))
        SELECT flat.*, coalesce(name, engine_id) AS agent_display_name FROM flat LEFT JOIN names ON engine_id = engine"""


def notebook_logs_sql(routed: str) -> str:
    """The notebook view over the routed table."""
    return f"""SELECT {_sql(*views.notebook_columns())}, timestamp FROM ({_routed(routed, "product = 'notebook'")})"""


def archive_logs_sql(archive: str) -> str:
    """The archive view over the JSON-line files below a folder; malformed lines are left out."""
    time = _scalar("entry", "$.timestamp")
    return f"""
        WITH entries AS (SELECT value, {_parsed('value')} AS entry FROM text.`{archive}`)
        SELECT {_sql(*views.archive_columns())}, CASE WHEN time RLIKE r'{ISO_INSTANT}' THEN try_cast(time AS TIMESTAMP) END AS timestamp
        FROM (SELECT variant_get(entry, '$.jsonPayload', 'variant') AS payload, {time} AS time
            FROM entries WHERE entry IS NOT NULL AND value RLIKE r'^\\s*\\{{')"""


def token_usage_sql(routed: str, spans: str) -> str:
    """The token view over stored spans and the prompts of the routed table."""
    conversation, model, given, made = map(J.key_path, (tokens.CONVERSATION, tokens.MODEL, tokens.INPUT_TOKENS, tokens.OUTPUT_TOKENS))
    texts = (f"array_compact(transform({_sql(J.array_at('payload', 'request.query.parts'))}, part -> {_scalar('part', '$.text')}))")
    prompt = (f"coalesce({_sql(J.text('payload', 'request.query.text'))}, "
              f"CASE WHEN size({texts}) > 0 THEN array_join({texts}, '\\n') END)")
    return f"""
        WITH calls AS (SELECT trace_id, start_time, {_parsed('attributes')} AS a FROM parquet.`{spans}`
            WHERE name LIKE '{tokens.GENERATION_PATTERN}'),
        prompts AS (SELECT nullif(substring_index(trace, '/', -1), '') AS trace_id, timestamp,
                {_sql(J.text('payload', 'userIamPrincipal'))} AS user, {prompt} AS prompt
            FROM ({_routed(routed, "product = 'assistant' AND method = 'streamassist'")})),
        traces AS (SELECT trace_id, min_by(user, struct(timestamp IS NULL, timestamp, user)) AS user_principal,
                min_by(prompt, struct(prompt IS NULL, timestamp IS NULL, timestamp, prompt)) AS query_text
            FROM prompts WHERE user IS NOT NULL AND trace_id IS NOT NULL GROUP BY trace_id)
        SELECT start_time, user_principal, query_text, {_scalar('a', conversation)} AS conversation_id, {_scalar('a', model)} AS model,
            {_whole_number('a', given)} AS input_tokens, {_whole_number('a', made)} AS output_tokens
        FROM calls LEFT JOIN traces USING (trace_id) WHERE variant_get(a, '{given}', 'variant') IS NOT NULL"""


def publish_views(spark: SparkSession, *, routed: str, legacy: str, archive: str, spans: str, prefix: str = "") -> list[str]:
    """Create or replace the four views in the current database, as ``prefix`` and their names.

    The arguments are the folders of the routed table, the legacy history, the
    archive's files and the spans.  Each must hold a file already, from which
    Spark reads the table's columns.
    """
    use_utc(spark)
    texts = {"assistant_logs": assistant_logs_sql(routed, legacy), "notebook_logs": notebook_logs_sql(routed),
             "archive_logs": archive_logs_sql(archive), "token_usage": token_usage_sql(routed, spans)}
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS {text}")
    return [prefix + name for name in texts]

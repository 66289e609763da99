"""The hourly JSON-line archive: writing it, scanning it and parsing its lines.

Each archive line is one log entry as a JSON object with ``insertId``,
``logName``, ``timestamp``, ``receiveTimestamp``, ``severity``, ``trace`` and
``jsonPayload``.  Files are grouped in day and hour folders by the UTC hour
of arrival.

Reading uses Spark's line reader, which splits large files into blocks across
tasks; each line is parsed once into a variant.  A line that is not a JSON
object gives no entry and is set aside with its file and line number.  No file
is read as a whole for that: a line's number is its place in its block plus
the lines of the file's earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.functions.time import iso_instant
from logloom.operators.routing import is_object

ENTRY_COLUMNS = ["timestamp", "json_payload"]

# ISO-8601 in UTC with microseconds, as every timestamp in the archive is written.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_archive_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``well_formed``, ``timestamp``, ``insert_id``, ``payload`` and ``json_payload`` to archive lines.

    ``timestamp`` accepts ISO-8601 with ``Z`` or a numeric offset and up to six
    fractional digits (NULL if absent or unparseable); ``payload`` is the
    ``jsonPayload`` value as a variant and ``json_payload`` its JSON text.
    The entry fields are NULL on lines that are not JSON objects.
    """
    df = J.with_parsed(lines, line_col, "_entry")
    e = F.col("_entry")
    ok = is_object(F.col(line_col), e)
    payload = J.node(e, "jsonPayload")
    return df.select(
        *[c for c in lines.columns],
        ok.alias("well_formed"),
        F.when(ok, iso_instant(J.text_at(e, "timestamp"))).alias("timestamp"),
        F.when(ok, J.text_at(e, "insertId")).alias("insert_id"),
        F.when(ok, payload).alias("payload"),
        F.when(ok, F.to_json(payload)).alias("json_payload"),
    )


def archive_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Well-formed archive lines as entries: timestamp, JSON text and parsed payload, insert id."""
    return (parse_archive_lines(lines, line_col).where(F.col("well_formed"))
            .select("timestamp", "json_payload", "payload", "insert_id"))


def with_file_places(lines: DataFrame) -> DataFrame:
    """Lines from Spark's text reader, batch or stream, as ``line`` with their file and the block they were read in."""
    return lines.select(F.col("_metadata.file_path").alias("object_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path``, with the file's path as ``object_name``."""
    return with_file_places(spark.read.option("recursiveFileLookup", "true").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Entries of the archive below ``path``: ``timestamp`` and ``json_payload``, one per well-formed line."""
    return archive_entries(read_archive_lines(spark, path)).select(*ENTRY_COLUMNS)


LOADED = "object_name string, block long, place long, timestamp timestamp, json_payload string, line string, well_formed boolean"


def load_archive(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Parse archive lines once and write both their entries and the malformed lines to a table at ``path``.

    ``place`` counts lines within a task, in the order of the file.
    """
    parsed = parse_archive_lines(lines.withColumn("place", F.monotonically_increasing_id()))
    (parsed.withColumn("line", F.when(~F.col("well_formed"), F.col("line")))
     .select("object_name", "block", "place", *ENTRY_COLUMNS, "line", "well_formed")
     .write.mode(mode).partitionBy("well_formed").parquet(path))


def loaded_entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a table written by ``load_archive``."""
    return spark.read.schema(LOADED).parquet(path).where("well_formed").select(*ENTRY_COLUMNS)


def set_aside_lines(loaded: DataFrame) -> DataFrame:
    """The malformed lines of a loaded archive, with file path and 1-based line number.

    ``loaded`` has a row per line, with object_name, block, place and well_formed.
    """
    earlier = Window.partitionBy("object_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (loaded.groupBy("object_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("object_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (loaded.where("NOT well_formed").join(blocks, ["object_name", "block"])
            .select("object_name", (F.col("place") + F.col("shift")).cast("int").alias("line_number"), "line"))


def envelope() -> Column:
    """The entry's fields other than the payload, serialised as a JSON object; NULL fields stay as null."""
    return F.to_json(F.struct(
        F.col("insert_id").alias("insertId"),
        F.col("log_name").alias("logName"),
        F.date_format("timestamp", ISO_MICROS).alias("timestamp"),
        F.date_format("receive_timestamp", ISO_MICROS).alias("receiveTimestamp"),
        F.col("severity"),
        F.col("trace"),
    ), {"ignoreNullFields": "false"})


def archive_lines(entries: DataFrame) -> DataFrame:
    """``day``, ``hour`` (of arrival, UTC) and the JSON line ``value`` of each entry.

    ``entries`` are log rows, with a parsed ``payload``, whose payload is a
    JSON object.  The envelope is serialised by ``to_json`` and the payload
    text is spliced in unchanged, so its keys keep their order and spelling.
    A payload with a raw line break is re-serialised from its variant, since
    a line may not contain one.
    """
    text = F.col("json_payload")
    payload = F.when(F.instr(text, "\n") + F.instr(text, "\r") > 0, F.to_json(F.col("payload"))).otherwise(text)
    env = F.col("_env")
    line = (F.when(env == "{}", F.concat(F.lit('{"jsonPayload":'), payload, F.lit("}")))
            .otherwise(F.concat(F.expr("substring(_env, 1, length(_env) - 1)"), F.lit(',"jsonPayload":'), payload, F.lit("}"))))
    return (entries.withColumn("_env", envelope())
            .select(F.date_format("receive_timestamp", "yyyy-MM-dd").alias("day"),
                    F.date_format("receive_timestamp", "HH").alias("hour"),
                    line.alias("value")))


def write_archive(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write archive lines as text files in ``day=.../hour=...`` folders.

    Rows are rebalanced on the folder columns first, so each hour is written
    by few tasks (few files), while adaptive execution still splits an hour
    that is much larger than the rest.
    """
    (lines.hint("rebalance", "day", "hour")
     .write.mode(mode).partitionBy("day", "hour").text(path))


def archived_hours(spark: SparkSession, path: str) -> DataFrame:
    """Lines per arrival hour of an archive written by ``write_archive``."""
    df = (spark.read.option("basePath", path).text(path)
          .select(F.col("day").cast("string").alias("day"), F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour")))
    return (df.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("entries"))
            .select(F.concat("day", F.lit(" "), "hour", F.lit(":00:00")).cast("timestamp").alias("hour"), "entries"))

"""How hard models are used: calls open at once, tokens per minute, and tokens spent on repeated prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.tokens import GENERATION_PATTERN, span_tokens
from logloom.session import ensure_checkpoint_dir

MINUTE = 60_000_000  # microseconds
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def model_calls(spans: DataFrame) -> DataFrame:
    """Model calls, one row each however often the span was delivered: trace_id, start, end, model and tokens.

    Times are microseconds.  Missing token counts add nothing.
    """
    single = (spans.where(F.col("name").like(GENERATION_PATTERN)).dropDuplicates(["trace_id", "span_id"])
              .select("trace_id", "span_id", "name", "start_time", "end_time", "attributes"))
    tokens = F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0))
    return span_tokens(single, keep=["end_time"]).select(
        "trace_id", F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"), "model",
        tokens.alias("tokens"))


def _floor(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def _date(micros: Column) -> Column:
    return F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd")


def peak_model_load(spans: DataFrame) -> DataFrame:
    """Per model and UTC day: calls, the most calls open at once and since when, and the most tokens of a minute.

    A call is open from its start up to, but not including, its end.  A day has
    a row if a call starts or is open on it.

    Every call opens and closes a count of open calls, once in each hour that it
    touches.  So the hours of a busy model are counted apart, in tasks of their
    own, and each begins with the calls that earlier hours left open.
    """
    start, end, hour, at = F.col("start"), F.col("end"), F.col("hour"), F.col("at")
    last = F.greatest(start, end - 1)
    hours = model_calls(spans).withColumn(
        "hour", F.explode(F.sequence(_floor(start, HOUR), _floor(last, HOUR), F.lit(HOUR).cast("long"))))
    begins = start >= hour
    opens = F.struct(F.greatest(start, hour).alias("at"), (end > start).cast("int").alias("change"),
                     begins.cast("int").alias("calls"), F.when(begins, F.col("tokens")).otherwise(0).alias("tokens"))
    closes = F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("calls"), F.lit(0).cast("long").alias("tokens"))
    changes = F.when((end > start) & (end < hour + HOUR), F.array(opens, closes)).otherwise(F.array(opens))
    # The window's default range takes in all changes of the same instant.
    open_calls = F.sum("change").over(Window.partitionBy("model", "hour").orderBy("at"))
    minutes = (hours.select("model", "hour", F.inline(changes)).withColumn("open", open_calls)
               .groupBy("model", "hour", _floor(at, MINUTE).alias("minute"))
               .agg(F.sum("calls").alias("calls"), F.sum("tokens").alias("tokens"),
                    F.max(F.struct("open", (-at).alias("before"))).alias("peak")))
    return (minutes.groupBy("model", _date(hour).alias("date"))
            .agg(F.sum("calls").alias("calls"), F.max("peak").alias("peak"), F.max("tokens").alias("peak_minute_tokens"))
            .select("model", "date", "calls", F.col("peak.open").alias("peak_calls"),
                    F.when(F.col("peak.open") > 0, F.timestamp_micros(-F.col("peak.before"))).alias("peak_at"),
                    "peak_minute_tokens"))


def cacheable_prompt_tokens(spans: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per UTC day and model: calls and tokens, and the part spent on prompts asked before within 24 hours.

    ``prompts`` has trace_id and query_text.  A trace asks its prompt when its
    first call starts, and repeats it if another trace asked exactly the same
    text earlier, by at most 24 hours.  Empty prompts never repeat.

    It is enough to know when each text was first and last asked on each day:
    an earlier trace is either of the same day, or the last of the day before.
    So no task has to see all traces of a popular prompt.
    """
    ensure_checkpoint_dir(spans.sparkSession)
    by_day = (model_calls(spans).groupBy("trace_id", _date(F.col("start")).alias("date"), "model")
              .agg(F.count(F.lit(1)).alias("calls"), F.sum("tokens").alias("tokens"), F.min("start").alias("start")))
    traces = (by_day.groupBy("trace_id")
              .agg(F.min("start").alias("asked"), F.collect_list(F.struct("date", "model", "calls", "tokens")).alias("use"))
              .join(prompts.select("trace_id", F.nullif("query_text", F.lit("")).alias("prompt")), "trace_id", "left")
              .withColumn("day", _floor(F.col("asked"), DAY)).checkpoint())
    days = (traces.where("prompt IS NOT NULL").groupBy("prompt", "day")
            .agg(F.min("asked").alias("first"), F.max("asked").alias("last")))
    before = F.lag(F.struct("day", "last")).over(Window.partitionBy("prompt").orderBy("day"))
    known = days.select("prompt", "day", "first", before["last"].alias("previous"))
    repeats = (F.col("asked") > F.col("first")) | (F.col("previous") >= F.col("asked") - DAY)
    spent = (traces.join(known, ["prompt", "day"], "left")
             .select(F.coalesce(repeats, F.lit(False)).alias("repeats"), F.inline("use")))
    return (spent.groupBy("date", "model")
            .agg(F.sum("calls").alias("calls"), F.sum("tokens").alias("tokens"),
                 F.coalesce(F.sum(F.when(F.col("repeats"), F.col("calls"))), F.lit(0)).alias("repeat_calls"),
                 F.coalesce(F.sum(F.when(F.col("repeats"), F.col("tokens"))), F.lit(0)).alias("repeat_tokens")))

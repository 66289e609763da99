"""Who had access to an engine, in which role and when, from the logged policy changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import json as J
from logloom.operators.views import assistant_engine


def _string(x: Column) -> Column:
    """A variant's text if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def policy_changes(entries: DataFrame) -> DataFrame:
    """Policy changes as engine_id, timestamp, principal and the granted (role, member) pairs.

    ``entries`` are log rows with a parsed ``payload``.  Rows without an engine
    or a time are left out, and so are roles and members that are not strings.
    """
    bindings = J.array_at("payload", "request.policy.bindings")
    grants = F.flatten(F.transform(bindings, lambda b: F.transform(
        F.coalesce(F.try_variant_get(b, "$.members", "array<variant>"), F.array().cast("array<variant>")),
        lambda m: F.struct(_string(F.variant_get(b, "$.role", "variant")).alias("role"), _string(m).alias("member")))))
    return (entries.select(assistant_engine("payload").alias("engine_id"), "timestamp",
                           J.text("payload", "userIamPrincipal").alias("principal"), grants.alias("grants"))
            .where(F.col("engine_id").isNotNull() & F.col("timestamp").isNotNull()))


def access_history(changes: DataFrame) -> DataFrame:
    """One row per unbroken time in which an engine's policies grant a role to a member.

    Each policy replaces the engine's one before.  Changes of an engine at the
    same instant act as one policy.  ``revoked_at`` is NULL while the grant
    lasts; ``granted_by`` and ``revoked_by`` are the least principal of those
    changes, NULL if none is known.

    Successive policies of an engine are numbered.  Within an unbroken run,
    these numbers and the places of a grant's rows grow alike, so their
    difference tells runs apart.
    """
    in_order = Window.partitionBy("engine_id").orderBy("timestamp")
    policies = (changes.groupBy("engine_id", "timestamp").agg(F.min("principal").alias("by"))
                .select("*", F.row_number().over(in_order).alias("number"),
                        F.lead(F.struct("timestamp", "by")).over(in_order).alias("next")))
    grants = (changes.select("engine_id", "timestamp", F.inline("grants"))
              .where(F.col("role").isNotNull() & F.col("member").isNotNull()).distinct())
    place = F.row_number().over(Window.partitionBy("engine_id", "role", "member").orderBy("number"))
    return (grants.join(policies, ["engine_id", "timestamp"])
            .withColumn("run", F.col("number") - place)
            .groupBy("engine_id", "role", "member", "run")
            .agg(F.min(F.struct("number", "timestamp", "by")).alias("first"), F.max(F.struct("number", "next")).alias("last"))
            .select("engine_id", "role", "member", F.col("first.timestamp").alias("granted_at"), F.col("first.by").alias("granted_by"),
                    F.col("last.next.timestamp").alias("revoked_at"), F.col("last.next.by").alias("revoked_by")))

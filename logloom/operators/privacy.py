"""Usage data without people: keyed pseudonyms in place of principals and sessions, and no texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 hashes at a time


def hmac_key(secret: bytes) -> tuple[bytes, bytes]:
    """The two blocks that HMAC-SHA-256 puts before the inner and the outer text."""
    padded = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in padded), bytes(b ^ 0x5C for b in padded)


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal digits; NULL for NULL."""
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "utf-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymised(usage: DataFrame, secret: bytes) -> DataFrame:
    """Replace people and sessions by pseudonyms, and prompts by their length in characters.

    ``usage`` has product, timestamp, methodName, engine_id, userIamPrincipal,
    session_id and userQuery.  Equal values have equal keys wherever the same
    secret is used, and without it a key can't be computed from a known name.
    The secret comes as a one-row table, so no plan or event log shows it.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = usage.sparkSession.createDataFrame([tuple(map(bytearray, hmac_key(secret)))], "_inner binary, _outer binary")
    hashed = [keyed_hash(F.col(name), F.col("_inner"), F.col("_outer")).alias(alias)
              for name, alias in (("userIamPrincipal", "user_key"), ("session_id", "session_key"))]
    return (usage.crossJoin(F.broadcast(key))
            .select("product", "timestamp", "methodName", "engine_id", *hashed, F.length("userQuery").cast("long").alias("prompt_chars")))

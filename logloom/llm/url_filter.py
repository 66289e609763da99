"""Allowing and blocking URLs by curated rules and by association rules mined from them.

Curated rules judge the URLs they fit.  Those verdicts are labels: FP-growth
finds combinations of URL tokens that go with a verdict, and rules of enough
confidence and support judge the URLs that no curated rule fits.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and paths that start with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest curated rule that fits, as a struct of rule and verdict; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of a URL that may tell something: host labels and path words, without numbers."""
    labels = F.transform(F.split(host, r"[.:@]"), lambda t: F.concat(F.lit("host "), t))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda t: F.concat(F.lit("path "), t))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda t: t.rlike(r"^\w+ .*\p{L}")))


class MinedRules(NamedTuple):
    """Rules from sets of tokens to a verdict, and for each frequent token the one that stands for it there."""

    rules: list[dict]
    names: dict[str, str]


def frequent_tokens(labelled: DataFrame, min_rows: float) -> list[dict]:
    """Tokens of at least ``min_rows`` rows: token, rows and name.

    Tokens that occur in exactly the same rows share a name, the first of them.
    Rules cannot tell such tokens apart, but would come in every combination.
    """
    tokens = (labelled.select("_key", F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("_key")).alias("where"))
              .where(F.col("rows") >= min_rows))
    same = Window.partitionBy("rows", "where")
    return [r.asDict() for r in tokens.select("token", "rows", F.min("token").over(same).alias("name")).collect()]


def mine_rules(labelled: DataFrame, *, max_rows: int = 20_000, max_tokens: int = 10, min_support: float = 0.01,
               min_confidence: float = 0.9) -> MinedRules:
    """Association rules from URL tokens to a verdict.

    ``labelled`` has tokens, verdict and _key, which tells rows apart.  Mining
    sees at most ``max_rows`` rows, those whose tokens hash lowest, and the
    ``max_tokens`` most frequent tokens of each, those that always occur together
    counting as one.  So there are never more than ``2 ** max_tokens /
    min_support`` rules.  Returns no rules for an empty frame.
    """
    sample = saved(labelled.orderBy(F.xxhash64("tokens", "_key")).limit(max_rows), "labelled_urls")
    known = frequent_tokens(sample, min_support * sample.count())
    if not known:
        return MinedRules([], {})
    names = F.from_json(F.lit(json.dumps({r["token"]: r for r in known})), "map<string,struct<rows:long,name:string>>")
    told = F.array_distinct(F.filter(F.transform("tokens", lambda t: F.try_element_at(names, t)), F.isnotnull))
    most = F.transform(F.slice(F.sort_array(told, asc=False), 1, max_tokens), lambda t: t["name"])
    baskets = sample.select(F.array_append(most, F.concat(F.lit("verdict "), "verdict")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = (model.associationRules.where(F.col("consequent")[0].startswith("verdict "))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 5).alias("verdict"),
                     "confidence", "support"))
    return MinedRules([r.asDict() for r in mined.collect()], {r["token"]: r["name"] for r in known})


def mined_verdict(mined: MinedRules, tokens: Column) -> Column:
    """The verdict of the most confident mined rule whose tokens are all present; NULL if none is.

    Rules are indexed by one of their tokens, so a URL is compared only with
    those that its own tokens lead to.
    """
    index: dict[str, list[dict]] = {}
    uses = Counter(token for rule in mined.rules for token in rule["tokens"])
    for rule in mined.rules:
        index.setdefault(min(rule["tokens"], key=lambda t: (uses[t], t)), []).append(rule)
    rule_type = "struct<confidence:double,support:double,verdict:string,tokens:array<string>>"
    known = F.from_json(F.lit(json.dumps(index)), f"map<string,array<{rule_type}>>")
    names = F.from_json(F.lit(json.dumps(mined.names)), "map<string,string>")
    named = F.array_distinct(F.filter(F.transform(tokens, lambda t: F.try_element_at(names, t)), F.isnotnull))
    led_to = F.flatten(F.transform(named, lambda t: F.coalesce(F.try_element_at(known, t), F.array().cast(f"array<{rule_type}>"))))
    return F.array_max(F.filter(led_to, lambda r: F.size(F.array_except(r["tokens"], named)) == 0))["verdict"]


def judge_urls(pages: DataFrame, rules: list[Rule], *, default: str = "allow", **mining) -> DataFrame:
    """Add host, path, rule and verdict to pages with a ``url``; earlier columns of these names are replaced.

    The longest fitting curated rule decides.  Elsewhere the mined rules do,
    and ``default`` where they say nothing, as for a NULL url.  ``rule`` is NULL
    unless a curated rule decided.
    """
    judged = (pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
              .withColumn("_fit", fitting_rule(rules, F.col("host"), F.col("path"))))
    labelled = (judged.where("_fit IS NOT NULL")
                .select(url_tokens(F.col("host"), F.col("path")).alias("tokens"), F.col("_fit.verdict").alias("verdict"),
                        F.xxhash64("url").alias("_key")).distinct())  # a URL counts once, however often it repeats
    mined = mine_rules(labelled, **mining)
    verdict = F.coalesce("_fit.verdict", mined_verdict(mined, url_tokens(F.col("host"), F.col("path"))), F.lit(default))
    return judged.withColumn("rule", F.col("_fit.rule")).withColumn("verdict", verdict).drop("_fit")

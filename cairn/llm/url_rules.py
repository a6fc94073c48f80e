"""Allowing and blocking URLs by a given rule list and by mined token combinations.

Given rules name a host and the start of a path. Where none fits, rules mined from labelled URLs decide: Spark's
FP-growth finds token combinations that labelled URLs share, and those that mostly stand for blocked ones become rules.
A rule is indexed by its rarest token, so a URL is only compared with rules that hold one of its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.shared import as_table

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "=blocked"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL column; both empty for null or without ://."""
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, PARTS, 1), UPPER, LOWER), F.regexp_extract(text, PARTS, 2)


def fitting_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict; null if none does.

    A rule like example.com/en/ fits its host and all subdomains if the path starts with /en/.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=lambda x: (len(x), x.index("/"))):
        host, slash, path = name.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, name).otherwise(rule)
        verdict = F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def url_tokens() -> Column:
    """Distinct tokens of the columns host and path: host labels, pairs of them, and path parts with digits as 0."""
    labels = F.filter(F.split("host", r"\."), lambda x: x != "")
    domain = F.concat(F.lit("domain:"), F.array_join(F.slice(F.reverse(labels), 1, 2), "."))
    parts = F.filter(F.split(F.regexp_replace("path", r"\d+", "0"), "/"), lambda x: x != "")
    return F.array_distinct(F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)), F.array(domain),
                                     F.transform(parts, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, least_pages: int, least_share: float, least_confidence: float) -> DataFrame:
    """Rules (tokens, key, confidence) from rows (tokens, blocked); key is the rule's rarest token.

    A rule's tokens stand together in at least `least_pages` blocked URLs and in `least_share` of all labelled ones.
    A rule that holds all tokens of another one is dropped, as it blocks nothing more. Without blocked rows there are none.
    """
    items = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED))))
                            .otherwise(F.col("tokens")).alias("items"))
    support = min(1.0, max(least_share, least_pages / max(1, labelled.count())))
    model = FPGrowth(minSupport=support, minConfidence=least_confidence).fit(items)
    found = as_table(model.associationRules.where(F.element_at("consequent", 1) == BLOCKED)
                     .select(F.array_sort("antecedent").alias("tokens"), "confidence"), "url-rules")
    frequency = (model.freqItemsets.where(F.size("items") == 1)
                 .select(F.element_at("items", 1).alias("key"), F.col("freq")))
    keyed = (found.select("*", F.explode("tokens").alias("key")).join(frequency, "key")
             .groupBy("tokens").agg(F.min_by("key", F.struct("freq", "key")).alias("key"), F.first("confidence").alias("confidence")))
    smaller = found.select(F.col("tokens").alias("part"), F.element_at("tokens", 1).alias("one"))
    held = (found.select("tokens", F.explode("tokens").alias("one")).join(smaller, "one")
            .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)))
    return as_table(keyed.join(held, "tokens", "left_anti"), "url-rules")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], least_pages: int = 20,
               least_share: float = 0.0005, least_confidence: float = 0.6) -> DataFrame:
    """Verdict on every URL: page_id, host, path, rule, verdict (allow or block) and confidence of a mined rule.

    `labels` has page_id and blocked for some pages. URLs that no given or mined rule fits are allowed.
    """
    host, path = url_parts("url")
    rule, verdict = fitting_rule(rules)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = labels.where("blocked IS NOT NULL").groupBy("page_id").agg(F.max("blocked").alias("blocked"))
    mined = mine_rules(parsed.join(known, "page_id").select(url_tokens().alias("tokens"), "blocked"),
                       least_pages, least_share, least_confidence)
    open_pages = (parsed.withColumn("verdict", verdict).where("verdict IS NULL")
                  .select("page_id", url_tokens().alias("own")))
    blocked = (open_pages.select("*", F.explode("own").alias("key")).join(mined, "key")
               .where(F.size(F.array_except("tokens", "own")) == 0)
               .groupBy("page_id").agg(F.max("confidence").alias("confidence")))
    return (parsed.withColumn("rule", rule).withColumn("given", verdict).join(blocked, "page_id", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("given", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    "confidence"))

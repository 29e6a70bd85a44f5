"""URL filtering by rules and by a character model for the URLs that no rule decides.

Two Markov models with contexts of up to three characters learn from the URLs that the rules
allow and block. A URL's score is the mean difference of its log-likelihoods under the two; a
threshold between the scores of allowed and of blocked URLs turns it into a verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
# Letters, a sign for any digits, and four marks; everything else is "_". With 32 signs there are
# at most 32**4 (about a million) grams, so the model table is small for any number of URLs.
SIGNS = 32
GRAM = 4
# Weight of the next shorter context, in occurrences.
BACKOFF = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """The distinct URLs with ``host`` (ASCII lower case, port included) and ``path``; both are
    empty without ``://``."""
    urls = pages.select(F.col(url_col).alias("url")).distinct()
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    return urls.select(
        "url",
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text of the longest rule that fits ``host`` and ``path``, null if none does.

    A rule such as ``example.com/en/`` fits the host and its subdomains where the path starts
    with ``/en/``. Of equally long rules the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/")))
    verdicts, texts = [], []
    for verdict, rule in ordered:
        host, path = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        verdicts.append(F.when(fits, F.lit(verdict)))
        texts.append(F.when(fits, F.lit(rule)))
    none = F.lit(None).cast("string")
    return F.coalesce(*verdicts, none), F.coalesce(*texts, none)


def _grams(urls: DataFrame) -> DataFrame:
    """The four-sign grams that each URL consists of, one row per character, with the URL's number."""
    signs = F.regexp_replace(F.regexp_replace(F.lower("url"), r"[0-9]+", "0"), r"[^a-z0/.?-]", "_")
    # The look-ahead takes in every gram and moves on by one sign, so a URL is read once.
    every = F.regexp_extract_all(F.concat(F.lit("_" * (GRAM - 1)), signs), F.lit(f"(?=(.{{{GRAM}}}))"), F.lit(1))
    return urls.select("number", "rule_verdict", F.explode(every).alias("gram"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """For every gram the log-ratio of its last sign's probability among allowed and blocked URLs.

    Probabilities of shorter contexts fill in where longer ones are rare or unseen.
    """
    counts = grams.groupBy("gram").agg(
        F.count_if(F.col("rule_verdict") == ALLOW).alias("allow"), F.count_if(F.col("rule_verdict") == BLOCK).alias("block")
    )
    # At most 32**4 rows, whatever the input: one task sums them for all context lengths.
    table = counts.repartition(1)
    chance = {ALLOW: F.lit(1.0 / SIGNS), BLOCK: F.lit(1.0 / SIGNS)}
    for length in range(1, GRAM + 1):
        table = table.withColumn("tail", F.substring("gram", GRAM - length + 1, length))
        table = table.withColumn("context", F.substring("tail", 1, length - 1))
        for side in (ALLOW, BLOCK):
            seen = F.sum(side).over(Window.partitionBy("tail"))
            total = F.sum(side).over(Window.partitionBy("context"))
            table = table.withColumn(f"p_{side}_{length}", (seen + BACKOFF * chance[side]) / (total + BACKOFF))
            chance[side] = F.col(f"p_{side}_{length}")
    return table.select("gram", F.log(chance[ALLOW] / chance[BLOCK]).alias("log_ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, the deciding ``rule`` or null, the ``verdict`` and the
    model's ``score``, above 0 for URLs like the allowed ones.

    Null and empty URLs score as the threshold and are allowed, as is everything without a rule
    when the rules give no examples of both kinds. Repeated rows keep their own results; other
    columns of ``pages`` are ignored.
    """
    verdict, rule = matching_rule(rules)
    urls = url_parts(pages, url_col).select("*", verdict.alias("rule_verdict"), rule.alias("rule"))
    # Written once, so that the numbers, which stand for the URLs below, stay the same.
    urls = stored(urls.withColumn("number", F.monotonically_increasing_id()), "numbered-urls")
    grams = _grams(urls)
    # The table of log-ratios has at most 32**4 rows of some 30 bytes.
    scores = grams.join(F.broadcast(log_ratios(grams)), "gram").groupBy("number").agg(F.avg("log_ratio").alias("mean_ratio"))
    judged = urls.join(scores, "number", "left").checkpoint()
    side = judged.groupBy("rule_verdict").agg(F.avg("mean_ratio").alias("mean"), F.stddev_pop("mean_ratio").alias("spread")).collect()
    found = {r["rule_verdict"]: (r["mean"], (r["spread"] or 0.0) + 1e-9) for r in side if r["mean"] is not None}
    if ALLOW in found and BLOCK in found:
        (high, high_spread), (low, low_spread) = found[ALLOW], found[BLOCK]
        score = F.coalesce(F.col("mean_ratio") - (high * low_spread + low * high_spread) / (low_spread + high_spread), F.lit(0.0))
    else:
        score = F.lit(0.0)
    by_model = F.when(score >= 0, ALLOW).otherwise(BLOCK)
    judged = judged.select("url", "host", "path", "rule", F.coalesce("rule_verdict", by_model).alias("verdict"), score.alias("score"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("own_url"))
    return (
        rows.join(judged, F.col("own_url") == F.col("url"), "left")
        .select(
            "page_id",
            F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "rule",
            F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )

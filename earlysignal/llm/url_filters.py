"""Address filters: stated rules first, then rules mined from the addresses that these decide.

A stated rule covers few sites. Spark's FP-growth mines which combinations of tokens go
with blocked addresses; combinations with enough support, confidence and lift become
rules. An inverted index, from the rarest token of each rule, finds those an address meets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.sampling import bounded_sample

BLOCK, ALLOW = "block", "allow"
#: Labelled addresses that rules are mined from, at most.
LABELLED_ROWS = 200_000
#: Tokens of one address that take part in mining: those whose share of blocked addresses differs most from the mean.
#: A set of n tokens has 2^n combinations, so long addresses from one template would otherwise never end.
BASKET = 10
MIN_SUPPORT, MIN_CONFIDENCE, MIN_LIFT = 0.01, 0.9, 1.2
_BLOCKED = "=blocked"


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset[str]
    confidence: float

    def __str__(self) -> str:
        return " ".join(sorted(self.tokens))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both are empty for null and for texts without ``://``."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], upper, upper.lower()), parts[1]


def url_tokens(url: Column) -> Column:
    """Distinct tokens of an address: labels of the host, words of the path and names of query parameters."""
    host, path = host_and_path(url)
    names = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("(?:^|&)([^=&]+)"), 1)

    def placed(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda t: t != ""), lambda t: F.concat(F.lit(f"{kind}:"), t))

    words = F.split(F.lower(path), r"[^\p{L}]+")
    return F.coalesce(F.array_distinct(F.concat(placed("host", F.split(host, r"\.")), placed("path", words), placed("query", names))), F.array().cast("array<string>"))


def stated_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host followed by the beginning of a path, such as ``example.com/ads/``. It fits
    that host and its subdomains. Of fitting rules of one length, the first by name wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def mine_rules(labelled: DataFrame, key: str, tokens: str = "tokens", blocked: str = "blocked") -> list[MinedRule]:
    """Token combinations that go with blocked addresses, without those that a shorter one of the same confidence covers.

    ``labelled`` has a boolean ``blocked`` a row. At most ``LABELLED_ROWS`` of its rows, chosen by a hash of ``key``, are read.
    """
    rows = bounded_sample(labelled.filter(F.col(blocked).isNotNull()), key, LABELLED_ROWS)
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col(blocked).cast("int").alias("bad"), F.col(tokens).alias("tokens"))
    n, bad = rows.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0))).first()
    if not bad:
        return []
    each = rows.select("row", "bad", F.explode("tokens").alias("token"))
    weight = F.abs(F.avg("bad") - bad / n) * F.sqrt(F.count("*"))
    telling = each.groupBy("token").agg(weight.alias("weight"), F.count("*").alias("rows")).filter(F.col("rows") >= MIN_SUPPORT * n)
    chosen = each.join(telling, "token").groupBy("row", "bad").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("weight"), "token"))), 1, BASKET)["token"].alias("items"))
    # Addresses without a frequent token count towards support, too.
    baskets = rows.select("row", "bad").join(chosen.drop("bad"), "row", "left").select(F.concat(F.coalesce("items", F.array()), F.when(F.col("bad") == 1, F.array(F.lit(_BLOCKED))).otherwise(F.array())).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets).associationRules
    found = found.filter((F.col("consequent")[0] == _BLOCKED) & (F.col("lift") >= MIN_LIFT)).select("antecedent", "confidence").collect()
    kept: list[MinedRule] = []
    for r in sorted(found, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        tokens_of = frozenset(r.antecedent)
        if not any(k.tokens < tokens_of and k.confidence >= r.confidence for k in kept):
            kept.append(MinedRule(tokens_of, r.confidence))
    return kept


def matching_rule(tokens: Column, rules: list[MinedRule]) -> Column:
    """The mined rule of highest confidence whose tokens all occur in ``tokens``, as text, or null."""
    used = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            used[token] += 1
    index: dict[str, list[MinedRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (used[t], t))].append(rule)

    @F.pandas_udf("string")
    def match(column: pd.Series) -> pd.Series:
        def best(tokens) -> str | None:
            fits = [r for t in tokens for r in index.get(t, ()) if r.tokens.issubset(tokens)]
            return str(min(fits, key=lambda r: (-r.confidence, str(r)))) if fits else None

        return column.map(best)

    return match(tokens)


def judge_urls(pages: DataFrame, verdicts: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judges every address: ``(key, host, path, rule, mined_rule, verdict)``.

    ``verdicts`` maps stated rules to ``block`` or ``allow``; what they decide is the training data for mined rules,
    which decide the rest. An address that no rule fits is allowed, and so are null, empty and malformed ones. Repeated
    rows are judged alike; columns of ``pages`` other than ``key`` and ``url`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url")).select("id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", stated_rule(F.col("host"), F.col("path"), verdicts))
    listed = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in verdicts.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("listed", listed).withColumn("tokens", url_tokens(F.col("url")))
    mined = mine_rules(rows.withColumn("blocked", F.col("listed") == BLOCK), "id")
    rows = rows.withColumn("mined_rule", matching_rule(F.col("tokens"), mined) if mined else F.lit(None).cast("string"))
    verdict = F.coalesce("listed", F.when(F.col("mined_rule").isNotNull(), BLOCK), F.lit(ALLOW))
    return rows.select(F.col("id").alias(key), "host", "path", "rule", "mined_rule", verdict.alias("verdict"))

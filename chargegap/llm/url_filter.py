"""Allow or block web addresses: given rules first, mined rules for the rest.

A given rule names a host (with its subdomains) and the start of a path.  Addresses that
such a rule decides are the labelled examples from which frequent combinations of
address parts are mined; combinations that almost always meant "block" judge addresses
that no given rule fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import packed, unpacked

# Host with path, and what the rule says.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
_BLOCK = "verdict:block"


def _address(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    host = F.regexp_extract(_address(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def parts_of(host: Column, path: Column) -> Column:
    """Distinct host names and path words of an address; digits count as one digit, so
    that running numbers do not make every address unique."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), "[^a-z0-9]+"),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(names, words), lambda x: ~F.endswith(x, F.lit(":")))))


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def mine_block_rules(labelled: DataFrame, support: float, confidence: float, least: int = 5) -> DataFrame:
    """Combinations of ``parts`` that hold for ``support`` of the labelled addresses, and ``least`` of
    them, and mean "block" with ``confidence``.  Columns: wanted, the parts of the rule, each as an
    array of those that may stand for it; confidence; and rarest, one row for each part that may
    stand for the one least often seen.

    A part that means "block" by itself needs no combination.  Others are combined if blocked
    addresses have them more often than the rest.  Parts that always occur together count as one.
    So long addresses don't multiply the combinations.
    """
    total = labelled.agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked")).first()
    enough = max(math.ceil(support * total.n), least)
    share = F.col("blocked") / F.col("freq")
    # At most (parts of an address) / support parts are frequent, so these rows are few.
    frequent = (labelled.select("verdict", F.xxhash64("parts", "verdict").cast("decimal(38,0)").alias("address"), F.explode("parts").alias("part"))
                .groupBy("part").agg(F.count("*").alias("freq"), F.count_if(F.col("verdict") == "block").alias("blocked"),
                                     F.sum("address").alias("addresses"))
                .where((F.col("blocked") >= enough) & ((share >= confidence) | (share > total.blocked / max(total.n, 1))))
                .groupBy("freq", "addresses", (share >= confidence).alias("alone")).agg(F.array_sort(F.collect_list("part")).alias("parts"))
                .collect())
    if not frequent:
        return labelled.where(F.lit(False)).select(F.array("parts").alias("wanted"), F.lit(0.0).alias("confidence"), "verdict").withColumnRenamed(
            "verdict", "rarest")
    alone = {p: ([p], r.freq) for r in frequent if r.alone for p in r.parts}
    combined = {r.parts[0]: (r.parts, r.freq) for r in frequent if not r.alone}
    # One basket with the parts to combine, and one for each part that needs none.
    items = F.explode(F.concat(F.array(F.array_intersect("parts", _strings(combined))),
                               F.transform(F.array_intersect("parts", _strings(alone)), lambda p: F.array(p))))
    baskets = labelled.select("verdict", items.alias("items")).select(
        F.when(F.col("verdict") == "block", F.array_append("items", F.lit(_BLOCK))).otherwise(F.col("items")).alias("items"))
    count = total.n + sum(freq for _, freq in alone.values())
    # Half an address less, so that rounding does not ask for one more.
    model = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / count, minConfidence=confidence).fit(baskets)
    known = F.create_map(*[c for p, (same, freq) in (alone | combined).items()
                           for c in (F.lit(p), F.struct(F.lit(freq).alias("freq"), _strings(same).alias("same")))])
    parts = F.transform("antecedent", lambda p: F.element_at(known, p))
    return model.associationRules.where(F.col("consequent")[0] == _BLOCK).select(
        F.transform(parts, lambda p: p["same"]).alias("wanted"), "confidence", F.explode(F.array_min(parts)["same"]).alias("rarest"))


def judge(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
          support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """The input rows with host, path, the given rule that fits (else NULL), the verdict,
    and the mined confidence of "block" where a mined rule decided.

    An address that neither a given nor a mined rule fits is allowed.  A NULL address, or
    one without ``://``, has an empty host and path.  Addresses are judged once per set of
    parts, however many share it.
    """
    rows = packed(pages)
    address = F.col("row").getField(url)
    rows = rows.withColumns({"host": host_of(address), "path": path_of(address)})
    rows = rows.withColumns({"given": rule_of(F.col("host"), F.col("path"), rules),
                             "parts": parts_of(F.col("host"), F.col("path"))})
    mined = mine_block_rules(rows.where(F.col("given").isNotNull()).select("parts", "given.verdict"),
                             support, confidence)
    open_sets = rows.where(F.col("given").isNull()).select("parts").distinct()
    blocked = (open_sets.withColumn("rarest", F.explode("parts"))
               .join(mined, "rarest")
               .where(F.forall("wanted", lambda same: F.arrays_overlap(same, F.col("parts"))))
               .groupBy(F.col("parts").alias("judged")).agg(F.max("confidence").alias("mined_confidence")))
    out = rows.join(blocked, F.col("given").isNull() & (F.col("parts") == F.col("judged")), "left")
    verdict = F.coalesce("given.verdict", F.when(F.col("mined_confidence").isNotNull(), "block"), F.lit("allow"))
    return unpacked(out, host=F.col("host"), path=F.col("path"), rule=F.col("given.rule"), verdict=verdict,
                    mined_confidence=F.col("mined_confidence"))

"""URL filter: host and path rules, and character language models for all other URLs.

Two smoothed variable-order Markov models over characters are counted from the
URLs that the rules accept and reject. Each other URL gets the mean, over its
characters, of the log-likelihood difference between the two, and is accepted
from a threshold on that was calibrated on rule-judged URLs left out of the
counts. All of it is DataFrame functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4  # characters in the longest sequence counted: three of context and the next one
PRIOR = 4.0  # weight of the shorter context's probability, in observations
SYMBOLS = 32  # 26 letters, digit, slash, dot, hyphen, anything else, and the start mark
HELD_OUT = 5  # one in so many judged URLs calibrates the threshold

#: Verdict and pattern (host, then path) of each rule.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def sequences(url: Column) -> Column:
    """Every character of a URL with those before it, in an alphabet of SYMBOLS characters."""
    plain = F.lower(F.coalesce(url, F.lit("")))
    plain = F.regexp_replace(F.regexp_replace(plain, r"[0-9]", "0"), r"[^a-z0/.\-]", "_")
    marked = F.concat(F.lit("^" * (ORDER - 1)), plain, F.lit("_"))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - (ORDER - 1)), lambda at: F.substring(marked, at, F.lit(ORDER)))


def score_table(counted: DataFrame) -> DataFrame:
    """Log-likelihood difference of the last character of each sequence, from counts ``accepted`` and ``rejected``.

    Probabilities start from a uniform one; each longer context pulls them towards
    its own counts, by as much as it has been seen. The table has at most
    SYMBOLS ** ORDER rows.
    """
    lower = None
    for size in range(1, ORDER + 1):
        level = counted.groupBy(F.substring("sequence", ORDER - size + 1, size).alias("sequence")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = Window.partitionBy(F.substring("sequence", 1, size - 1))
        level = level.withColumns({f"{kind}_context": F.sum(kind).over(context) for kind in ("accepted", "rejected")})
        if lower is None:
            level = level.withColumns({"p_accepted": F.lit(1 / SYMBOLS), "p_rejected": F.lit(1 / SYMBOLS)})
        else:
            shorter = lower.select(F.col("sequence").alias("shorter"), "p_accepted", "p_rejected")
            level = level.join(shorter, F.substring("sequence", 2, size) == F.col("shorter"))
        lower = level.select("sequence", *(((F.col(kind) + PRIOR * F.col(f"p_{kind}")) / (F.col(f"{kind}_context") + PRIOR)).alias(f"p_{kind}") for kind in ("accepted", "rejected")))
    return lower.select("sequence", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("difference"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = SITE_RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits, or else by the models.

    One row per input row: the key, ``host``, ``path``, ``rule`` (null where none
    fits), ``verdict`` (allow or block) and ``score``, the mean log-likelihood
    difference per character (null where a rule decided). Null URLs count as empty.
    Equal rows get equal verdicts. If the rules accept or reject nothing, there is
    nothing to compare with and every other URL is allowed.
    """
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    named = named.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = named.withColumn("by", longest_rule(F.col("host"), F.col("path"), rules)).select("key", "url", "host", "path", "by.rule", "by.verdict")

    is_held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    spread = judged.select(F.explode(sequences(F.col("url"))).alias("sequence"), *(F.when((F.col("verdict") == verdict) & ~is_held_out, 1).otherwise(0).alias(kind) for verdict, kind in (("allow", "accepted"), ("block", "rejected"))))
    counted = spread.groupBy("sequence").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    differences = F.broadcast(score_table(counted))

    def scored(rows: DataFrame) -> DataFrame:
        """One row per distinct key and URL, with its mean difference and how many rows it stands for."""
        parts = rows.select("key", "url", "verdict", F.posexplode(sequences(F.col("url"))).alias("at", "sequence"))
        return parts.join(differences, "sequence").groupBy("key", "url", "verdict").agg(F.avg("difference").alias("score"), F.count_if(F.col("at") == 0).alias("rows"))

    held_out = scored(judged.where(F.col("verdict").isNotNull() & is_held_out))
    middle = lambda verdict: F.median(F.when(F.col("verdict") == verdict, F.col("score")))
    limit = held_out.agg(((middle("allow") + middle("block")) / 2).alias("limit")).first().limit

    others = scored(judged.where(F.col("verdict").isNull())).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    verdict = F.when(F.col("score") < F.lit(limit), "block").otherwise("allow")
    by_model = others.select("key", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.lit(None).cast("string").alias("rule"), verdict.alias("verdict"), "score")
    by_rule = judged.where(F.col("verdict").isNotNull()).select("key", "host", "path", "rule", "verdict", F.lit(None).cast("double").alias("score"))
    return by_rule.unionByName(by_model).withColumnRenamed("key", key)

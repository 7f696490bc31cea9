"""URL filter: listed rules first, then a ratio of two character language models.

One model learns from URLs that a rule allows, the other from those that a rule blocks. Each is a
variable-order Markov model: a character is predicted from the longest context in which it was
seen, and every order is smoothed by the next shorter one. The mean difference of
log-likelihood per character, against a threshold calibrated on URLs held back from training,
judges the URLs without a rule. All steps are DataFrame operations, and the models keep every
sequence of characters, so they grow with the input and are joined by shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import column, saved, table

ORDER = 4  # characters of context at most
SMOOTHING = 4.0  # weight of the next shorter context, in characters seen
# Sequences that make up this share of all characters, as "https" does, are looked up by broadcast: at
# most 1 / COMMON of them exist, and in a shuffle each would send its rows to one task.
COMMON = 1 / 4096
STEPS = 2.0**32  # gains are multiples of 1 / STEPS, so that their sums are exact in any order
ALPHABET = 128  # the shortest context expects each of so many characters alike


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does.

    The rules become one expression, which suits lists of up to some hundred rules.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest_first]
    found = [F.when(ok, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for ok, r in zip(fits, longest_first)]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _characters(urls: DataFrame) -> DataFrame:
    """One row for each character of ``said``: ``gram`` is the character after its ORDER predecessors."""
    padded = F.concat(F.lit("^" * ORDER), "said", F.lit("$"))
    at = urls.withColumn("_padded", padded).withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("said") + 1)))
    return at.withColumn("gram", F.substr("_padded", F.col("_at"), F.lit(ORDER + 1))).drop("_padded", "_at", "said")


def train(urls: DataFrame) -> DataFrame:
    """The gain of every sequence in ``said``, learned from the rows whose ``good`` is true or false.

    Rows to be judged are given as well, with a null in ``good``: they teach nothing, but their
    sequences are in the result. Returns ``gram`` (ORDER characters and the next one), ``n`` (how
    often it occurs) and ``gain``, the difference of its log-probabilities under the two models. Where
    neither model has seen a sequence, its longest known ending counts.
    """
    counted = saved(_characters(urls).groupBy("gram").agg(
        F.count_if("good").cast("double").alias("good"), F.count_if(~F.col("good")).cast("double").alias("bad"),
        F.count("*").alias("n"),
    ), "url-grams")
    seen = F.col("good") + F.col("bad") > 0
    same_context = Window.partitionBy("context")

    def smoothed(count, shorter):
        return F.when(seen, (F.col(count) + SMOOTHING * shorter) / (F.col(f"{count}_all") + SMOOTHING)).otherwise(shorter)

    # From the shortest context on, each order leans on the one before. A window or a key of these joins
    # holds sequences that differ in one character, so it has no more rows than there are characters.
    level = None
    for k in range(ORDER + 1):
        ending = F.substr("gram", F.lit(ORDER + 1 - k), F.lit(k + 1))
        own = counted.groupBy(ending.alias("gram")).agg(*[F.sum(c).alias(c) for c in ("good", "bad", "n")]) if k < ORDER else counted
        own = own.withColumn("context", F.substr("gram", F.lit(1), F.lit(k))).withColumns(
            {f"{c}_all": F.sum(c).over(same_context) for c in ("good", "bad")}
        )
        if level is None:
            own = own.withColumns({"_good": F.lit(1 / ALPHABET), "_bad": F.lit(1 / ALPHABET)})
        else:
            shorter = level.select(F.col("gram").alias("_tail"), F.col("p_good").alias("_good"), F.col("p_bad").alias("_bad"))
            own = own.withColumn("_tail", F.substr("gram", F.lit(2), F.lit(k))).join(shorter, "_tail")
        level = own.select("gram", "n", smoothed("good", F.col("_good")).alias("p_good"), smoothed("bad", F.col("_bad")).alias("p_bad"))
    gain = F.round(F.log(F.col("p_good") / F.col("p_bad")) * STEPS) / STEPS
    return saved(level.select("gram", "n", gain.alias("gain")), "url-model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``gain`` to rows with ``said``: the mean difference of log-likelihood per character.

    The model must have been given these rows. They need distinct ``_row`` values.
    """
    rows = _characters(urls.select("_row", "said"))
    size = model.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(model.filter(F.col("n") > size * COMMON).select("gram", "gain"))
    others = rows.join(common, "gram", "left_anti").join(model.filter(F.col("n") <= size * COMMON), "gram")
    gains = rows.join(common, "gram").select("_row", "gain").unionByName(others.select("_row", "gain"))
    return gains.groupBy("_row").agg(F.avg("gain").alias("gain"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The gain that best separates good from bad rows: both kinds of error count by their share.

    Without rows of both kinds it is 0.
    """
    cell = F.round(F.greatest(F.least("gain", F.lit(5.0)), F.lit(-5.0)), 2)
    cells = scored.groupBy(cell.alias("cell")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).orderBy("cell").collect()  # at most 1001 rows
    good, bad = (sum(c[k] for c in cells) for k in ("good", "bad"))
    if not good or not bad:
        return 0.0
    best, threshold, lost, stopped = -1.0, 0.0, 0, 0
    for lower, upper in zip(cells, cells[1:]):
        lost, stopped = lost + lower["good"], stopped + lower["bad"]
        if stopped / bad - lost / good > best + 1e-12:
            best, threshold = stopped / bad - lost / good, (lower["cell"] + upper["cell"]) / 2
    return threshold


def judge_urls(pages: DataFrame, url: str = "url", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``gain`` (null under a rule) to each row.

    The rule that fits best decides; without one, the models do. A null URL, or one without
    ``://``, has an empty host and path; it is judged by the models from its text, and a null or
    empty text has gain 0. Repeated rows are judged alike. Without examples of both kinds
    every gain is 0 and the verdict ``allow``. Existing columns with these names are replaced. All
    columns are written to the work folder once, so select those you need first.
    """
    new = ["host", "path", "rule", "verdict", "gain"]
    kept = {c: f"set_aside_{k}" for k, c in enumerate(pages.columns) if c.lower() not in new}
    host, path = url_parts(F.col("_url"))
    rows = pages.select(column(url).alias("_url"), *[column(c).alias(own) for c, own in kept.items()])
    rows = rows.withColumns({"host": host, "path": path, "said": F.lower(F.coalesce("_url", F.lit("")))})
    found = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    rows = rows.withColumns({"rule": found["rule"], "verdict": found["verdict"], "_row": F.monotonically_increasing_id()})
    rows = saved(rows.drop("_url"), "url-rows")  # a row keeps its number, whatever is computed again
    fold = F.crc32(F.col("said").cast("binary")) % 4 == 0
    good = F.col("verdict") == "allow"
    taught = rows.filter(~fold).agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad")).first()
    if taught["good"] and taught["bad"]:
        model = train(rows.select("said", F.when(~fold, good).alias("good")))
        check = rows.filter(F.col("rule").isNotNull() & fold).select("_row", "said", good.alias("good"))
        threshold = calibrated_threshold(score(check, model).join(check, "_row"))
        rows = rows.join(score(rows.filter(F.col("rule").isNull() & (F.col("said") != "")), model), "_row", "left")
    else:
        threshold, rows = 0.0, rows.withColumn("gain", F.lit(None).cast("double"))
    judged = rows.withColumn("gain", F.when(F.col("rule").isNull(), F.coalesce("gain", F.lit(0.0))))
    judged = judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("gain") >= threshold, "allow").otherwise("block")))
    return judged.select(*[F.col(own).alias(c) for c, own in kept.items()], *new)


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decided and the verdict."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "gain")

"""URL filter: host and path rules, and boosted trees for URLs that no rule decides.

The trees learn from the URLs that rules decide. What they are told about a URL's
suffix and first folder is how often other hosts are blocked there, so a rule for
one part of a suffix doesn't decide all the rest of it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables, bounded_sample

#: Labelled URLs of each verdict that the trees are trained on, at most.
FIT_URLS = 20_000
TREES, DEPTH = 15, 4
#: Groups of hosts. Blocked shares are counted over the hosts of all other groups.
GROUPS = 5
#: Suffixes and folders with a smaller share of all URLs count as unknown, so there are at most 1,000 known ones of each.
LEAST_SHARE = 0.001
FEATURES = (
    "length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_length", "suffix_blocked", "folder_blocked"
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (like ``example.com/en/``) that holds for a host or its parent and a beginning of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _placed(urls: DataFrame) -> DataFrame:
    """Add the host's ``suffix`` (top-level domain) and ``group``, and the path's first ``folder``."""
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "folder": F.regexp_extract("path", "^/([^/]*)/", 1),
        "group": F.pmod(F.xxhash64("host"), F.lit(GROUPS)).cast("int"),
    })


def blocked_shares(urls: DataFrame, column: str, tables: RunTables) -> DataFrame:
    """For each frequent value of ``column``: the blocked share of all its URLs, once without each group of hosts.

    ``urls`` needs ``group`` and ``label`` (1: block, null: undecided).
    """
    others = [F.col("group") != group for group in range(GROUPS)]
    shares = [(F.count_if(other & (F.col("label") == 1)) + 1) / (F.count_if(other) + 2) for other in others]
    counts = tables.save(urls.groupBy(column).agg(F.count("*").alias("urls"), F.array(*shares).alias(f"{column}_shares")), column)
    total = counts.agg(F.sum("urls")).first()[0] or 0
    return counts.where(F.col("urls") >= LEAST_SHARE * total).drop("urls")


def lexical_features(urls: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    """Add ``FEATURES`` to rows with ``url``, ``host`` and ``path``. ``shares`` holds the :func:`blocked_shares` by column."""
    url, length = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    rows = _placed(urls)
    for column, known in shares.items():
        rows = rows.join(F.broadcast(known), column, "left")
    return rows.withColumns(
        {
            "length": length.cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digits": count("[0-9]") / length,
            "entropy": F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
            "parameters": count("[?&][^&#]"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "suffix_length": F.length("suffix").cast("double"),
        }
        | {f"{column}_blocked": F.coalesce(F.get(f"{column}_shares", "group"), F.lit(0.5)) for column in shares}
    )


def judge_urls(urls: DataFrame, id_column: str = "id") -> DataFrame:
    """Add ``blocked`` to rows with ``url``, ``host``, ``path`` and ``label`` (1: block, 0: allow, null: undecided).

    Boosted trees over lexical features learn from the labelled rows and judge all. Unless both
    labels occur nothing is blocked.
    """
    tables = RunTables(urls.sparkSession, "url_filter")
    sample = bounded_sample(urls.where("label is not null"), id_column, "label", FIT_URLS)
    if sample.select("label").distinct().count() < 2:
        return urls.withColumn("blocked", F.lit(False))
    placed = _placed(urls).select("suffix", "folder", "group", "label")
    shares = {column: blocked_shares(placed, column, tables) for column in ("suffix", "folder")}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=0, cacheNodeIds=False)
    rows = tables.save(assembler.transform(lexical_features(sample, shares)).select("features", "label"), "features")
    model = PipelineModel([assembler, trees.fit(rows.coalesce(4))])
    return model.transform(lexical_features(urls, shares)).select(*urls.columns, (F.col("prediction") == 1).alias("blocked"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url", id_column: str = "page_id") -> DataFrame:
    """Judge every URL: by the longest rule that fits it, else by trees trained on the URLs that rules decide.

    ``rules`` maps a host and path beginning, like ``example.com/en/``, to ``allow`` or
    ``block``; it becomes one expression and is meant to be short. Returns, for each row of
    ``pages``, its id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A null URL, or one
    without ``://``, has an empty host and path and is judged by the trees. If the rules decide
    only one way, or nothing, other URLs are allowed. Other columns are ignored.
    """
    url = F.col(url_column).cast("string")
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), host(url).alias("host"), path(url).alias("path"))
    rows = rows.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    decided = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    rows = rows.withColumn("decided", decided)
    judged = judge_urls(rows.withColumn("label", (F.col("decided") == "block").cast("double")))
    verdict = F.coalesce("decided", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"))

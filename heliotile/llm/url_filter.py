"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

Everything on the main path is DataFrame, SQL and MLlib work inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed, join_small

#: (host, path prefix, verdict): a rule fits its host and all subdomains; the longest fitting rule wins.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

FEATURES = [
    "n_chars", "host_chars", "path_chars", "depth", "labels", "digit_ratio", "path_digit_ratio", "hyphens", "entropy",
    "parameters", "query_chars", "has_fragment", "secure", "suffix_block_rate",
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    options = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in rules
    ]
    return F.array_max(F.array(*options)) if options else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _entropy(text: Column) -> Column:
    """Shannon entropy of a string's characters in bits."""
    letters = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9))))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Numeric features of ``url``, ``host`` and ``path``, and ``suffix``, the host's last label."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    digits = lambda c: F.regexp_count(c, F.lit("[0-9]")) / F.greatest(F.length(c), F.lit(1))
    return urls.withColumns(
        {
            "n_chars": F.length(url),
            "host_chars": F.length(host),
            "path_chars": F.length(path),
            "depth": F.regexp_count(path, F.lit("/[^/]")),
            "labels": F.regexp_count(host, F.lit("[^.]+")),
            "digit_ratio": digits(url),
            "path_digit_ratio": digits(path),
            "hyphens": F.regexp_count(host, F.lit("-")),
            "entropy": _entropy(host),
            "parameters": F.regexp_count(query, F.lit("[^&;]+")),
            "query_chars": F.length(query),
            "has_fragment": F.contains(url, F.lit("#")).cast("int"),
            "secure": url.startswith("https:").cast("int"),
            "suffix": F.substring_index(host, ".", -1),
        }
    )


def filter_urls(
    urls: DataFrame,
    rules: list[tuple[str, str, str]],
    labelled: DataFrame | None = None,
    url_column: str = "url",
    training_rows: int = 50_000,
    trees: int = 15,
    depth: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    The longest fitting rule decides (``rule`` names it); all other URLs get the
    verdict of gradient-boosted trees.  The trees learn from ``labelled`` (columns
    ``url`` and ``verdict``), or, without it, from the URLs that the rules decide.
    About ``training_rows`` of them are used, chosen by a hash of the URL; the
    suffix statistics (smoothed share of blocked URLs per last host label) count
    all labelled rows.  With labels of only one kind that verdict is given to all,
    and with none ``allow``.

    A null URL, or one without ``://``, has an empty host and path and no rule and is
    judged by its features.  Repeated rows are judged alike; an empty table gives an
    empty result.  Existing columns of the five names are replaced.
    """
    def parted(table: DataFrame) -> DataFrame:
        host, path = split_url(F.col("url"))
        return table.withColumns({"host": host, "path": path})

    kept = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    # the caller's columns travel in one struct, so that none can clash with a feature
    rows = parted(urls.select(F.struct(*kept).alias("row"), F.col(f"`{url_column}`").cast("string").alias("url")))
    rows = rows.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = rows.where("fits is not null").select("url", "host", "path", F.col("fits.verdict").alias("verdict"))
    else:
        known = parted(labelled.where("url is not null").select("url", "verdict"))
    known = known.withColumn("label", (F.col("verdict") == "block").cast("double")).where("label is not null")
    suffix = F.substring_index("host", ".", -1)
    statistics = known.groupBy(suffix.alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
    statistics = checkpointed(statistics)
    blocked, total = statistics.agg(F.coalesce(F.sum("blocked"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    prior = blocked / max(1, total)

    if 0 < blocked < total:
        rates = statistics.select("suffix", ((F.col("blocked") + 20 * prior) / (F.col("n") + 20)).alias("suffix_block_rate"))

        def described(table: DataFrame) -> DataFrame:
            table = join_small(lexical_features(table), rates, ["suffix"]).fillna(prior, ["suffix_block_rate"])
            return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)

        share = min(1.0, training_rows / total)
        chosen = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
        training = checkpointed(described(chosen).select("features", "label"))
        trees_fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(training)
        scored = trees_fitted.transform(described(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("block_score", F.lit(float(prior)))
    judged = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "row.*", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", judged).alias("verdict"), "block_score"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``, learned from the URLs that the rules decide."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, RULES).drop("url")

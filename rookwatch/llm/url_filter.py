"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

Uses only built-in Spark functions, with no UDFs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.llm.documents import input_partition_id, lower_ascii
from rookwatch.plans.joins import Lookup

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ("part", "page_id", "url")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (`verdict`, `host`, `path`) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the best matching `rule` and `verdict` per page.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to block rules, then to the longer host. If no rule
    matches, `rule` is null and the verdict is `default`. The host runs from the first `://` to the
    path, query or fragment, with ASCII letters lowercased. A URL that is null or has no `://` has
    an empty host and path. Rules containing nulls are ignored, duplicate pages are preserved, and
    extra columns are ignored.

    Each URL is exploded into all combinations of host suffix and directory prefix, up to the
    maximum rule depth. These are joined to the rules on the first `prefix_bytes` of their SHA-256,
    and matches are verified against the full digest. The rules may be too large to broadcast.
    Duplicate pages are grouped only within an input partition, so no single task has to re-expand
    all of them.
    """
    keyed_rules = _key_rules_by_digest(rules)
    max_labels, max_slashes = keyed_rules.agg(F.max("labels"), F.max("slashes")).first()
    by_prefix = keyed_rules.groupBy(
        _digest_prefix(F.col("digest"), prefix_bytes).alias("prefix")
    )
    entry = F.struct("length", "blocks", "labels", "rule", "verdict", "digest", "path")
    rule_index = Lookup(by_prefix.agg(F.collect_set(entry).alias("entries")), "prefix")

    host, path = _parse_host_and_path()
    digests = F.transform(
        _build_lookup_expressions(max_labels or 1, max_slashes or 0),
        lambda text: F.sha2(text, 256),
    )
    # Prepend a null sentinel that matches no rule, to retain each page and count its duplicates.
    exploded = (
        pages.select(input_partition_id(), "page_id", "url", host, path)
        .withColumn(
            "digest", F.explode(F.array_prepend(digests, F.lit(None).cast("string")))
        )
        .withColumn("prefix", _digest_prefix(F.col("digest"), prefix_bytes))
    )
    is_sentinel = F.col("digest").isNull()
    matching_rules = F.filter(
        "entries",
        lambda e: (e["digest"] == F.col("digest"))
        & F.col("path").startswith(e["path"]),
    )
    best_matches = (
        _join_rule_index(exploded, rule_index)
        .filter(is_sentinel | F.col("entries").isNotNull())
        .groupBy(*_PAGE_COLUMNS)
        .agg(
            F.max(F.array_max(matching_rules)).alias("best"),
            F.count_if(is_sentinel).alias("copies"),
        )
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("page_id", "url", host, path, "best.rule", verdict)


def _join_rule_index(exploded: DataFrame, rule_index: Lookup) -> DataFrame:
    """Join the rules on digest prefix, without shuffling lookup rows that cannot match."""
    if rule_index.is_small:
        return rule_index.join(exploded, "left")
    candidates = rule_index.prefilter(
        exploded.filter(F.col("digest").isNotNull()), F.col("prefix")
    )
    sentinel_rows = exploded.filter(F.col("digest").isNull())
    matched = rule_index.join(candidates, spread_by=F.struct(*_PAGE_COLUMNS))
    return matched.unionByName(sentinel_rows, allowMissingColumns=True)


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _key_rules_by_digest(rules: DataFrame) -> DataFrame:
    """Key each rule by the digest of its host plus its path through the last slash."""
    valid_rules = rules.select(
        "verdict", lower_ascii(F.col("host")).alias("host"), "path"
    ).dropna()
    rule = F.concat("host", "path")
    slash_count = _count("path", "/")
    return valid_rules.select(
        rule.alias("rule"),
        "verdict",
        "path",
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        (_count("host", ".") + 1).alias("labels"),
        slash_count.alias("slashes"),
        F.sha2(F.concat("host", _folder(slash_count)), 256).alias("digest"),
    )


def _build_lookup_expressions(max_labels: int, max_slashes: int) -> Column:
    """Concatenate each domain suffix of `host` with each directory prefix of `path`."""
    label_counts = F.sequence(
        F.lit(1), F.least(_count("host", ".") + 1, F.lit(max_labels))
    )
    path_depths = F.sequence(F.lit(0), F.least(_count("path", "/"), F.lit(max_slashes)))

    def expand_host_suffix(label_count: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.transform(path_depths, lambda depth: F.concat(suffix, _folder(depth)))

    return F.flatten(F.transform(label_counts, expand_host_suffix))


def _folder(depth: Column) -> Column:
    """Return the prefix of `path` up to and including its first `depth` slashes."""
    prefix = F.call_function("substring_index", F.col("path"), F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def _count(column: str, char: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(char)))


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.substring(digest, 1, 2 * prefix_bytes)

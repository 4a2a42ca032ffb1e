"""Test URL filter rules against hand-written cases, brute force and reference SQL."""

import random

from pyspark.sql import functions as F

from rookwatch.llm.queries import URL_VERDICTS_SQL, url_verdicts
from rookwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpus import frame, run_sql, write_corpus

CASES = [
    (
        "http://WWW.Example.NET/en/a?b=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://example.net?x/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/a", "example.net:80", "/a", None, ALLOW),
    (
        "a://example.com/de/#x://org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    (
        f"x://{'a.' * 9999}net{'/' * 9999}",
        f"{'a.' * 9999}net",
        "/" * 9999,
        "net/",
        BLOCK,
    ),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_verdicts_match_handwritten_cases(spark, tmp_path):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), (None, CASES[1])]
    folder = write_corpus(
        tmp_path, pages=[(page_id, case[0]) for page_id, case in cases_with_ids]
    )
    columns = "page_id", "host", "path", "rule", "verdict"
    expected = [
        dict(zip(columns, (page_id, *case[1:]))) for page_id, case in cases_with_ids
    ]
    assert_same_rows(url_verdicts(spark, folder), expected)
    assert_same_rows(run_sql(folder, URL_VERDICTS_SQL), expected)


def test_hash_prefix_collisions_do_not_affect_verdicts(spark, either_size):
    rng = random.Random(4)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=5)])[: rng.randrange(7)]

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(2)) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(400)]
    pages_df = frame(
        spark, "pages", enumerate(f"s://{host}{path}" for host, path in url_parts)
    )
    rules_df = spark.createDataFrame(
        [*rules, (BLOCK, None, "/")], "verdict host path".split()
    )
    actual = collect_by_key(
        apply_url_rules(pages_df, rules_df, default="none", prefix_bytes=1), "page_id"
    )
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "none", 0, None))
        assert (actual[page_id]["rule"], actual[page_id]["verdict"]) == (rule, verdict)


def test_duplicate_pages_do_not_cause_partition_skew(spark, as_if_large):
    duplicates_df = spark.range(6400, numPartitions=32).selectExpr(
        "1L AS page_id", "'a://net/' AS url"
    )
    verdicts_df = apply_url_rules(
        duplicates_df, create_rule_table(spark, [(BLOCK, "net", "/")])
    )
    partition_counts = (
        verdicts_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {BLOCK}
    assert sum(row["count"] for row in partition_counts) == 6400
    assert max(row["count"] for row in partition_counts) <= 3200


def test_handles_empty_pages_or_rules(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).collect() == []
    [row] = apply_url_rules(
        frame(spark, "pages", [(1, "a://b/")]), create_rule_table(spark, [])
    ).collect()
    assert (row.rule, row.verdict) == (None, ALLOW)


def test_sample_data_matches_reference_sql(spark, larger_folder):
    assert_same_rows(
        url_verdicts(spark, larger_folder), run_sql(larger_folder, URL_VERDICTS_SQL)
    )

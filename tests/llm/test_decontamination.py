"""Test winnowing against hand-computed cases and reference SQL that compares every window."""

import random

from rookwatch.llm.decontamination import drop_contaminated, find_contamination
from rookwatch.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.compare import assert_same_rows, collect_by_key, collect_dicts
from tests.llm.corpus import frame, generate_text, run_sql, write_corpus

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT.upper()),
    (8, "Émile said"),
    (7, None),
    (6, "?!"),
]


def test_finds_and_drops_contaminated_documents(spark, either_size):
    docs = [
        (1, f"So: {BENCHMARK_TEXT.title().replace(' ', ', ')}!"),
        (2, BENCHMARK_TEXT.replace("two", "2")),
        (3, "émile said, then Émile SAID"),
        (4, f"{generate_text(4, 100_000)} {BENCHMARK_TEXT[4:]}"),
        (5, None),
        (6, ""),
        (None, "Émile said"),
    ]
    docs, benchmark = frame(spark, "documents", docs), frame(
        spark, "benchmark", BENCHMARK_ITEMS
    )
    results = collect_by_key(find_contamination(docs, benchmark), "doc_id")
    assert {
        key: (row["n_words"], row["n_hit"], row["item_ids"])
        for key, row in results.items()
    } == {
        1: (12, 11, [9, 10]),
        2: (11, 0, []),
        3: (5, 2, [8]),
        4: (100_010, 10, [9, 10]),
        5: (0, 0, []),
        6: (0, 0, []),
        None: (2, 2, [8]),
    }
    assert results[1]["hits"] == [{"start": 1, "end": 11}, {"start": 2, "end": 12}]
    clean_rows = [row for row in collect_dicts(docs) if row["doc_id"] in (2, 5, 6)]
    assert_same_rows(drop_contaminated(docs, benchmark), clean_rows)


def test_finds_all_matching_windows_with_small_vocabulary(spark, tmp_path, as_if_large):
    rng = random.Random(6)

    def random_text(num_words: int, alphabet: str) -> str:
        return " ".join(rng.choices(alphabet, k=num_words))

    items = [
        (n, random_text(n % 25, "ab" if n % 25 > 6 else "abcdefgh")) for n in range(50)
    ]
    docs = [(n, random_text(rng.choice([3, 9, 10, 40, 1600]), "ab")) for n in range(60)]
    docs += [(n, random_text(600, "abcdefgh")) for n in range(50, 70)] + [
        (70, "a " * 1200)
    ] * 2
    folder = write_corpus(
        tmp_path, documents=docs, benchmark=[*items, (50, "a " * 10), items[12]]
    )
    assert_same_rows(
        benchmark_overlap(spark, folder), run_sql(folder, BENCHMARK_OVERLAP_SQL)
    )


def test_empty_tables(spark, tmp_path):
    assert (
        benchmark_overlap(
            spark, write_corpus(tmp_path / "a", benchmark=BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    [row] = benchmark_overlap(
        spark, write_corpus(tmp_path / "b", documents=[(1, BENCHMARK_TEXT)])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (11, 0, False)


def test_matches_reference_sql_on_sample_data(spark, sample_folder):
    expected = run_sql(sample_folder, BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_folder), expected)


def test_texts_are_prefiltered_before_any_shuffle(spark, as_if_large, capsys):
    docs = frame(spark, "documents", [(1, BENCHMARK_TEXT), (2, "clean")])
    drop_contaminated(docs, frame(spark, "benchmark", BENCHMARK_ITEMS)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan[plan.index("Exchange hashpartitioning") :]

"""Test the pipeline stages on a corpus with known bad records. All PII is synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rookwatch.llm.documents import read_corpus_table
from rookwatch.llm.tokens import default_tokenizer_file
from rookwatch.plans.lineage import write_and_reload
from tests.compare import collect_by_key, collect_dicts
from tests.llm.corpus import SYLLABLES, generate_text, write_corpus
from tests.test_retries import fail_first_attempt

CLEAN_DOCS = [
    (n, generate_text(n, 50, lang), lang, "web", 7)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
ITEM = generate_text(100, 15)
LONG = generate_text(101, 20_000)
DIRTY_DOCS = [
    (40, None),
    (41, "1234 !"),
    (42, CLEAN_DOCS[0][1].upper()),
    CLEAN_DOCS[1],
    (43, LONG),
    (44, f"{LONG} kaki"),
    (45, f"{generate_text(45, 30)} {ITEM}"),
    (46, f"{generate_text(46, 30)} kaki@example.org"),
    (None, generate_text(47, 30)),
]


def test_stages_produce_expected_output_despite_task_failures(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=CLEAN_DOCS + DIRTY_DOCS, benchmark=[(1, ITEM)]
    )
    docs = input_docs = read_corpus_table(spark, folder, "documents")
    expected_ids = {row[0] for row in CLEAN_DOCS + DIRTY_DOCS}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {42, 44}, {45}, set()]
    ):
        docs, expected_ids = (
            write_and_reload(stage(spark, fail_first_attempt(docs), folder)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids

    rows = collect_by_key(docs, "doc_id")
    input_rows = collect_dicts(input_docs)
    assert [rows[n] for n in range(len(CLEAN_DOCS))] == input_rows[: len(CLEAN_DOCS)]
    assert rows[46]["text"] == f"{generate_text(46, 30)} [EMAIL]"
    assert rows[46]["n_chars"] == len(rows[46]["text"])

    pieces = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.piece
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert {piece.doc_id for piece in pieces} == expected_ids
    for doc_id, row in rows.items():
        token_ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == row["text"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

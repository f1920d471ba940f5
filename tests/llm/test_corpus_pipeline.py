from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playmart.scratch import materialize
from tests.llm.support import generate_text, table
from tests.support import collect_multiset, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(0, 15)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [(n, generate_text(n, 100), "en", "abc"[n % 3], None) for n in range(1, 61)]
    rows += [
        (100, None, "en", "a", None),
        (101, "", None, None, 0),
        (102, "12 34", "en", "a", 5),
        (103, generate_text(1, 100), None, "b", None),
        (104, generate_text(2, 101), "en", None, None),
        rows[2],
        (105, f"{generate_text(105, 20_000)} {QUESTION}", "en", "c", None),
        (None, generate_text(106, 100), None, None, None),
    ]
    docs, ids_by_stage = table(spark, DOCUMENT_SCHEMA, rows), {}
    input_dtypes = docs.dtypes
    input_rows = set(collect_tuples(docs))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes and set(collect_tuples(docs)) <= input_rows
        docs = materialize(stage(spark, docs, folder), name)
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )

    clean_ids = [*range(1, 61), None]
    assert ids_by_stage["language_id"] == Counter([*clean_ids, 3, 103, 104, 105])
    assert ids_by_stage["near_duplicates"] == Counter([*clean_ids, 105])
    assert ids_by_stage["decontamination"] == Counter(clean_ids)
    # The null source is capped at 300 words; the others split 5,800 words in a 1:2:3 ratio.
    source_counts = Counter(
        doc_id and "abc"[doc_id % 3]
        for doc_id in ids_by_stage["source_mixing"].elements()
    )
    assert source_counts == {"a": 10, "b": 19, "c": 29, None: 3}
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]


def test_empty_input(spark, folder):
    table(spark, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert not collect_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32"
    )

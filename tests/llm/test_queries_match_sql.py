"""Compare corpus queries with their equivalent SQL on sample and edge-case data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.queries import (
    archived_pages,
    benchmark_contamination,
    near_duplicate_documents,
)
from tests.llm.support import generate_text


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with null IDs, duplicate IDs and duplicate rows."""
    long_text = generate_text(1, 300)
    passage = generate_text(2, 14)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "Été, OK",
        "été ok",
        "Été ok",
        long_text,
        long_text,
        f"{long_text} the end",
    ]
    texts += [
        f"{generate_text(3, 40)} {passage.upper()}",
        passage,
        passage[:-9],
        f"{passage}. {passage}",
    ]
    ids = pa.array([1, 2, 3, 4, 5, 6, None, 8, 8, None, 11, 11, 13, 14], pa.int64())
    benchmark_items = {
        "item_id": [10, 9, 9, None, 3],
        "text": [passage, "OK", passage, "the end", None],
    }
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": [*ids.to_pylist(), 7],
            "url": [*texts, ""],
            "html": [*texts, long_text],
        },
        "benchmark": benchmark_items,
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    "query", [archived_pages, benchmark_contamination, near_duplicate_documents]
)
def test_query_matches_equivalent_sql(sql_comparisons, query, folder):
    sql_comparisons[query, folder].result()

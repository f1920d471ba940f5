import zlib

import numpy as np
import pytest

from playmart.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from playmart.llm.queries import document_languages
from tests.llm.support import TEXT_SCHEMA, read_stored_rows, table
from tests.support import collect_multiset, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = (
    "the weather is getting worse and they think that nothing will change this week "
)
GERMAN = (
    "das Wetter wird schlechter und sie glauben nicht dass sich daran etwas ändert "
)
RUSSIAN = "погода становится хуже и они думают что ничего не изменится "
TRAINING_ROWS = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (None, RUSSIAN, "ru")]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(3, None, "xx"), (4, "", "xx"), (5, ENGLISH, None)]
    return train_language_model(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows)
    )


def test_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀 \u0301"),
        (None, "ПОГОДА"),
        (4, "they think"),
    ]
    rows += [(4, "they think"), (5, ENGLISH * 2_000 + GERMAN * 6_000)]
    result = identify_language(table(spark, TEXT_SCHEMA, rows), model)
    assert model.languages == ("de", "en", "ru")
    assert collect_multiset(result, "doc_id", "lang_pred") == {
        **dict.fromkeys(
            [(1, "und"), (2, "und"), (3, "und"), (None, "ru"), (5, "de")], 1
        ),
        (4, "en"): 2,
    }
    for language, score in collect_tuples(result, "lang_pred", "score"):
        assert score == 0 if language == "und" else 0.5 < score <= 1


def test_predictions_are_independent_of_batching(model):
    texts = [
        text.encode()
        for text in ["we", "", "w", " es  ", ENGLISH * 3_000, "ä", "1", "t"]
    ]
    batch_predictions = model.predict(texts)
    for text, (language, score) in zip(texts, batch_predictions):
        assert model.predict([text]) == [(language, pytest.approx(score))]


def test_ties_resolve_to_first_language_and_fail_score_filter(spark):
    documents = table(
        spark, LABELLED_SCHEMA, [(n, ENGLISH, lang) for n, lang in enumerate("cab")]
    )
    tied_model = train_language_model(documents)
    assert tied_model.predict([b"weather"]) == [("a", pytest.approx(1 / 3))]
    assert filter_by_language_score(documents, tied_model).count() == 0


def test_empty_training_set(spark):
    untrained = train_language_model(table(spark, LABELLED_SCHEMA))
    documents = table(spark, TEXT_SCHEMA, [(1, "word"), (2, "12"), (3, None)])
    assert collect_multiset(
        identify_language(documents, untrained), "lang_pred", "score"
    ) == {("und", 0.0): 3}
    assert collect_tuples(filter_by_language_score(documents, untrained), "doc_id") == [
        (1,)
    ]
    assert identify_language(table(spark, TEXT_SCHEMA), untrained).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )

import random
from collections import Counter, defaultdict
from hashlib import sha256

from playmart.llm.decontamination import find_contamination
from playmart.llm.queries import benchmark_contamination
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_words,
    generate_text,
    read_stored_rows,
    table,
    tokenize,
)
from tests.support import collect_multiset, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(matched_ids)),
            )
        )
    return results


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    passage = generate_words(1, 25)

    def generate_repetitive_text(length: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é", "É"], [9, 9, 1, 1], k=length))

    items = [(n, generate_repetitive_text(rng.randint(9, 13))) for n in range(12)]
    items += [
        (20, " ".join(passage)),
        (21, " ".join(passage)),
        (21, "Solo"),
        (None, "two words"),
    ]
    items += [
        (22, None),
        (23, "?!"),
        (24, "three little words"),
        (24, "three little words"),
    ]
    documents = [(n, generate_repetitive_text(rng.randint(0, 90))) for n in range(150)]
    documents += [
        (200, " ".join(passage[:9])),
        (201, "-".join(passage[15:]).upper()),
        (202, f"{generate_text(2, 60_000)} {' '.join(passage[3:14])}"),
        (203, "solo; two words three little words, SOLO"),
        (203, "another text under the same id"),
        (204, None),
        (205, ""),
        (None, "solo"),
        (None, "solo"),
    ]
    result = find_contamination(
        table(spark, TEXT_SCHEMA, documents), table(spark, ITEM_SCHEMA, items)
    )
    actual = Counter()
    for row in result.collect():
        hit_positions = tuple(
            pos for span in row.spans for pos in range(span.start, span.end)
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        actual[row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)] += 1
    assert actual == Counter(brute_force_contamination(documents, items))


def test_empty_tables(spark):
    result = find_contamination(
        table(spark, TEXT_SCHEMA, [(1, "a b")]), table(spark, ITEM_SCHEMA)
    )
    assert collect_tuples(result, "doc_id", "n_words", "n_hit", "contaminated") == [
        (1, 2, 0, False)
    ]
    assert (
        find_contamination(
            table(spark, TEXT_SCHEMA), table(spark, ITEM_SCHEMA, [(1, "a b")])
        ).count()
        == 0
    )


def test_sample_matches_brute_force(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, n_words, hit_positions, matched_ids in brute_force_contamination(
        documents, items
    ):
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        expected[
            doc_id,
            n_words,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        ] += 1
    assert any(contaminated for *_, contaminated in expected)
    assert collect_multiset(benchmark_contamination(spark, sample_dir)) == expected

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import tokenizing
from playmart.llm.queries import default_tokenizer_file, stored_token_ids
from playmart.llm.rans import RansCoder, normalise_frequencies
from playmart.llm.token_blocks import Block, pack_block, unpack_block
from playmart.llm.token_store import read_tokens, write_tokens
from playmart.llm.tokenizing import TextEncoder, is_plain_byte_level
from tests.llm.support import TEXT_SCHEMA, generate_text, read_stored_rows, table
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r.,'s1é×\u00a0\u0085\u2003\u3000中😀\0",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> Path:
    return Path(default_tokenizer_file().removeprefix("file://"))


@pytest.fixture(scope="module")
def plain_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> TextEncoder:
    return TextEncoder(tokenizer_path.read_text(), "<u2", by_pieces=True)


@pytest.fixture
def library_input(monkeypatch) -> list[bytes]:
    """Capture the texts that encoders pass to the tokenizers library."""
    captured_texts = []
    encode_each = TextEncoder._encode_each

    def spy(self, texts):
        captured_texts.extend(texts)
        return encode_each(self, texts)

    monkeypatch.setattr(TextEncoder, "_encode_each", spy)
    return captured_texts


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_encoding_is_correct_when_pieces_exceed_cache_capacity(
    tokenizer_path, plain_ids, monkeypatch
):
    monkeypatch.setattr("playmart.llm.tokenizing._REMEMBERED_BYTES", 1_000)
    encoder = TextEncoder(tokenizer_path.read_text(), "<u2", by_pieces=True)
    for text in [
        generate_text(1, 20),
        generate_text(1, 500),
        generate_text(2, 500),
        generate_text(1, 30),
        "",
        generate_text(1, 10),
    ]:
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u2").tolist() == plain_ids(text)


def test_recurring_words_are_cached_after_cache_fills(
    tokenizer_path, plain_ids, library_input, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
    encoder = TextEncoder(tokenizer_path.read_text(), "<u2", by_pieces=True)
    texts = [
        generate_text(n, 40) + (" latecomers" if n >= 20 else "") for n in range(40)
    ]
    for text in texts:
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u2").tolist() == plain_ids(text)
    assert b"".join(library_input).count(b" latecomers") <= 2

    library_input.clear()
    encoder.encode([texts[0].encode()])
    assert len(b"".join(library_input)) == len(texts[0])


def test_worker_reuses_encoder_cache_across_tasks(tokenizer_path, library_input):
    def run_task() -> list[bytes]:
        encoder = tokenizing.worker_encoder(tokenizer_path.read_text(), "<u2", True)
        return encoder.encode([generate_text(1, 50).encode()])

    first_result = run_task()
    library_input.clear()
    assert run_task() == first_result
    assert not library_input


def test_encoding_is_correct_under_hash_collisions(
    tokenizer_path, plain_ids, monkeypatch
):
    monkeypatch.setattr(
        tokenizing, "_slots", lambda pieces: np.zeros(len(pieces), np.int64)
    )
    encoder = TextEncoder(tokenizer_path.read_text(), "<u4", by_pieces=True)
    for text in [
        "",
        "a",
        "a\0",
        "a",
        generate_text(1, 50),
        generate_text(1, 80),
        "".join(TEXT_FRAGMENTS),
        "x" * 5_000,
    ]:
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)


def test_is_plain_byte_level_rejects_other_tokenizer_types(tokenizer_path):
    assert is_plain_byte_level(tokenizer_path.read_text())
    assert not is_plain_byte_level(
        tokenizer_path.with_name("word_bpe_49k.json").read_text()
    )


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_001])
@pytest.mark.parametrize("counts", [[5], [10**12, 0, 1], [1] * 70_000], ids=len)
def test_coder_round_trip(counts, count):
    symbols = np.random.default_rng(0).choice(np.flatnonzero(counts), count)
    coder = RansCoder(normalise_frequencies(np.array(counts)))
    assert (coder.decode(coder.encode(symbols), count) == symbols).all()


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 300_000) % 5_000
    counts = np.bincount(symbols)
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert (
        8 * len(RansCoder(normalise_frequencies(counts)).encode(symbols))
        < 1.02 * entropy_bits
    )


def test_detects_corrupted_bytes_and_mismatched_frequency_table():
    coder = RansCoder(normalise_frequencies(np.array([3, 2, 1, 0])))
    packed = pack_block(Block([7, None], np.array([40, 20]), np.arange(60) % 3), coder)
    assert unpack_block(packed, coder).doc_ids == [7, None]
    for offset in range(len(packed)):
        # Flip one bit to simulate corruption.
        corrupted = bytearray(packed)
        corrupted[offset] ^= 1
        with pytest.raises(ValueError):
            unpack_block(bytes(corrupted), coder)
    with pytest.raises(ValueError):
        unpack_block(packed, RansCoder(normalise_frequencies(np.array([0, 3, 2, 1]))))
    with pytest.raises(ValueError):
        coder.encode(np.array([3]))


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_path, plain_ids
):
    rows = [(n * 7 % 301 - 50, generate_text(n, n % 40)) for n in range(300)]
    rows += [
        (None, "no id"),
        (400, None),
        (2**62, "".join(TEXT_FRAGMENTS)),
        (401, generate_text(0, 50_000)),
    ]
    rows += [(402, "again")] * 150 + [(402, "another text")]
    size_options = {"block_tokens": 500, "shard_tokens": 20_000}
    manifest = write_tokens(
        table(spark, TEXT_SCHEMA, rows),
        str(tmp_path),
        str(tokenizer_path),
        **size_options,
    )
    assert manifest.count() > len(list(tmp_path.glob("*.rans"))) > 5

    stored_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *plain_ids(text), 0) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_empty_input_round_trip(spark, tmp_path, tokenizer_path):
    assert (
        write_tokens(
            table(spark, TEXT_SCHEMA), str(tmp_path), str(tokenizer_path)
        ).count()
        == 0
    )
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_sample_round_trip(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(stored_token_ids(spark, sample_dir))) == expected

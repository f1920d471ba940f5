"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are counted per partition and then aggregated by Spark. The resulting log-probability
matrix has a fixed size and is broadcast to score full texts in batches.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import (
    as_list,
    iter_chunk_slices,
    lengths_to_offsets,
    encode_utf8,
)

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 18

# The matrix takes 1 MiB per language, so this bounds the broadcast size.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 1 << 17
_PADDING = " " * (MAX_ORDER - 1)
_SPACE = ord(" ")
_COMBINING_MARK_FLAG = 1 << 31
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier; ``log_probabilities`` has shape (languages, n-gram buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    alphabet: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        characters, starts = _normalize_texts(texts, self.alphabet)
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for rows, row_starts, buckets in _sparse_ngrams(characters, starts):
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total[rows] += np.add.reduceat(
                    weights.take(buckets), row_starts, dtype=np.float64
                )
        # Each character is counted once per n-gram order, so rescale to avoid overconfident scores.
        logits = log_likelihoods.T / MAX_ORDER + self.log_priors
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        content = characters[len(_PADDING) :]
        has_letter = np.logical_or.reduceat(
            (content != _SPACE) & (content < _COMBINING_MARK_FLAG), starts
        )
        return [
            (self.languages[lang_idx], score) if is_valid else (UNDETERMINED, 0.0)
            for lang_idx, score, is_valid in zip(
                logits.argmax(axis=1), scores.tolist(), has_letter
            )
        ]


def train_language_model(
    documents: DataFrame, documents_per_language: int = 20_000, smoothing: float = 0.1
) -> LanguageModel:
    """Train a language classifier on the rows that have both ``text`` and ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing ``doc_id``. Sampled texts are not truncated, and priors come from all labelled rows.
    """
    labelled = documents.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    labels = sorted(doc_counts)
    lang_idx = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("lang")).cast("int")
        - 1
    )
    doc_count = F.get(
        F.lit([doc_counts[label] for label in labels]).cast("array<long>"), lang_idx
    )
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count) < documents_per_language
    )
    ngram_counts = _count_ngrams(
        sample.filter(F.col("text") != "").select(
            lang_idx.alias("row"), encode_utf8("text").alias("text")
        ),
        len(labels),
    )

    has_ngrams = ngram_counts.any(axis=1)
    languages = tuple(label for label, has_text in zip(labels, has_ngrams) if has_text)
    smoothed = ngram_counts[has_ngrams] + np.float32(smoothing)
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Ignore unseen n-grams, which would bias predictions toward the language with the least text.
    log_probabilities[:, ~ngram_counts.any(axis=0)] = 0
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, np.log(priors), log_probabilities, _build_character_map()
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` alone.

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if the model
    had no training data. Ties are broken by language name, ascending. Rows, including duplicates,
    are processed independently without a shuffle. Existing ``lang_pred`` and ``score`` columns are
    overwritten; other columns pass through.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_TYPE.names}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, preserving all columns.

    If the model had no training data, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_fields_bc = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**model_fields_bc.value)
        batches = (
            as_list(texts[chunk]) for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [row for batch in batches for row in local_model.predict(batch)],
            _PREDICTION_TYPE,
        )

    return predict(encode_utf8("text"))


def _count_ngrams(texts: DataFrame, n_rows: int) -> np.ndarray:
    """Return a matrix of n-gram counts, aggregated by the ``row`` column and hash bucket."""
    char_map_bc = texts.sparkSession.sparkContext.broadcast(_build_character_map())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch["row"].to_numpy()
            for row in np.unique(rows).tolist():
                row_texts = batch["text"].filter(rows == row)
                total = counts.setdefault(row, np.zeros(1 << BUCKET_BITS, np.int64))
                for chunk in iter_chunk_slices(row_texts, _CHUNK_BYTES):
                    characters, starts = _normalize_texts(
                        as_list(row_texts[chunk]), char_map_bc.value
                    )
                    for _, _, buckets in _sparse_ngrams(characters, starts):
                        np.add.at(total, buckets, 1)
        for row, total in counts.items():
            nonzero = np.flatnonzero(total)
            columns = {
                "row": np.full(len(nonzero), row),
                "bucket": nonzero,
                "n": total[nonzero],
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(count_partition, "row long, bucket long, n long")
    totals = (
        partial_counts.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    matrix = np.zeros((n_rows, 1 << BUCKET_BITS), np.float32)
    matrix[totals["row"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return matrix


@cache
def _build_character_map() -> np.ndarray:
    """Map each code point to a lowercase letter, a flagged combining mark, or otherwise a space."""
    char_map = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if character.isalpha():
            char_map[ord(character)] = ord(character.lower()[0])
        elif unicodedata.category(character).startswith("M"):
            char_map[ord(character)] = ord(character) | _COMBINING_MARK_FLAG
    return char_map


def _normalize_texts(
    texts: Sequence[bytes], char_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one code point array, along with each text's start offset.

    Words are separated by single spaces. Padding before the first text and after every text stops
    n-grams from crossing text boundaries. Offsets exclude the leading padding.
    """
    padded = [text.decode(errors="replace") + _PADDING for text in texts]
    code_points = np.frombuffer("".join([_PADDING, *padded]).encode("utf-32-le"), "<u4")
    characters = char_map.take(code_points)
    in_word = characters != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    padding_offsets = lengths_to_offsets([len(text) for text in padded])
    keep_mask[padding_offsets[:, None] + np.arange(len(_PADDING))] = True
    lengths = np.add.reduceat(keep_mask, padding_offsets, dtype=np.int64)
    return characters[keep_mask], lengths_to_offsets(lengths[:-2])


def _sparse_ngrams(
    characters: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield bounded-size CSR chunks that sum to the text-by-bucket n-gram count matrix.

    Each chunk covers one n-gram order and holds a row slice, row offsets and bucket indices.
    """
    for offset in range(0, len(characters) - len(_PADDING), _CHUNK_BYTES):
        window = characters[offset : offset + _CHUNK_BYTES + len(_PADDING)]
        length = len(window) - len(_PADDING)
        rows = slice(
            starts.searchsorted(offset, "right") - 1,
            starts.searchsorted(offset + length),
        )
        row_starts = np.maximum(starts[rows] - offset, 0)
        hashes = np.zeros(length, np.uint32)
        for shift in reversed(range(MAX_ORDER)):
            hashes = (hashes + window[shift : shift + length]) * _HASH_MULTIPLIER
            yield rows, row_starts, (hashes >> (32 - BUCKET_BITS)).astype(np.intp)

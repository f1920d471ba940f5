"""Finding benchmark passages in a corpus by a prefix-filtered set join, in DataFrame code only.

A window of a benchmark item is a set of shingles, and a document that contains the window holds
all of them. With the shingles ordered by their rarity in the corpus, the prefix that full
containment makes necessary is thus a single token: the rarest one (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). Only that token is joined. Its place in the
window fixes where the window would have to start; length and position bounds rule out documents
with no room for it there, and the remaining candidates are compared word by word.

The corpus is read twice, to count and to search, and its texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.documents import document_key, replicate_documents
from playmart.llm.words import word_list
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize

SHINGLE_WORDS = 3

# The only broadcast is a Bloom filter of at most this many 64-bit cells, whatever the benchmark.
PREFILTER_CELLS = 1 << 21


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Search each ``doc_id`` and ``text`` for the windows of each ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    Returns one row per document: ``doc_id``, its ``key``, ``n_words``, ``n_hit`` (the words inside
    any occurrence of a window), ``spans`` (those words as merged ranges from ``start`` to before
    ``end``), the sorted ``item_ids`` found, and ``contaminated``.

    Null and empty texts have no words and no windows; long ones are searched whole. Repeated
    documents and those without an id each get their row. An item id counts once, however often it
    is listed, and an item without an id causes hits but is not named. Other columns are ignored.
    An empty benchmark leaves every document clean.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "item-windows"
    )
    shingles = materialize(
        _window_shingles(item_windows.select("window").distinct()), "shingles"
    )
    widths = sorted(width for (width,) in shingles.select("width").distinct().collect())
    corpus = _corpus_shingles(documents, widths or [SHINGLE_WORDS])

    frequencies = (
        _with_prefilter_flag(corpus, shingles).filter("passes").groupBy("token").count()
    )
    prefixes = materialize(_select_prefix_tokens(shingles, frequencies), "prefixes")
    sightings = materialize(
        _find_candidate_matches(corpus, prefixes, window_words), "sightings"
    )
    occurrences = materialize(_verify_matches(sightings, prefixes), "occurrences")

    items = (
        lookup_join(
            occurrences.select("key", "window").distinct(), item_windows, ["window"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    findings = _merge_spans(occurrences).join(items, "key")
    return lookup_join(sightings.filter("is_first"), findings, ["key"]).select(
        F.col("key.id").alias("doc_id"),
        "key",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, with all of their columns."""
    findings = find_contamination(documents, benchmark, window_words)
    return replicate_documents(documents, findings.filter("contaminated"), F.lit(0))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", word_list("text").alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .distinct()
    )


def _hash_shingle(words: str, position: str, width: int) -> Column:
    """The hash of ``width`` words from a position on, or of as many as there are."""
    return F.xxhash64(*(F.get(words, F.col(position) + step) for step in range(width)))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Each shingle of each ``window``: its ``token``, ``width`` and ``offset`` in the window."""
    width = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - width))
    placed = windows.select("window", width.alias("width"), offsets.alias("offset"))
    return placed.withColumn("token", _hash_shingle("window", "offset", SHINGLE_WORDS))


def _corpus_shingles(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The ``token`` of each width at each ``position``; one row of every document ``is_first``.

    Generated code passes ``words`` along by reference, so it must be dropped before any shuffle.
    """
    tokens = F.array(*(_hash_shingle("words", "position", width) for width in widths))
    return (
        documents.select(document_key().alias("key"), word_list("text").alias("words"))
        .select("key", "words", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "key", "words", "position", F.posexplode(tokens).alias("nth_width", "token")
        )
        .withColumn(
            "is_first", F.coalesce("position", F.lit(0)) + F.col("nth_width") == 0
        )
    )


def _with_prefilter_flag(corpus: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``passes``, which holds for every ``token`` of ``wanted`` and for very few others."""
    cell = F.shiftright("token", 18).bitwiseAND(PREFILTER_CELLS - 1).alias("cell")
    bits = F.expr(
        " | ".join(f"(1L << int((token >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    sieve = wanted.groupBy(cell).agg(F.bit_or(bits).alias("set_bits"))
    probed = corpus.select("*", cell).join(F.broadcast(sieve), "cell", "left")
    return probed.withColumn(
        "passes", F.col("set_bits").bitwiseAND(bits).eqNullSafe(bits)
    )


def _select_prefix_tokens(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The prefix of each window, unless the corpus lacks one of its shingles altogether."""
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")
    return (
        lookup_join(shingles, frequencies, ["token"])
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("window", "rarest.token", "rarest.offset")
    )


def _find_candidate_matches(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Where prefix tokens may stand, with the ``context`` that a window there could cover.

    The first row of every document is kept too, which saves a pass for the word counts.
    """
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1)
    return (
        _with_prefilter_flag(corpus, prefixes)
        .filter(F.col("passes") | F.col("is_first"))
        .select(
            "key",
            "is_first",
            F.size("words").alias("n_words"),
            "position",
            F.when(F.col("passes"), F.col("token")).alias("token"),
            context_start.alias("context_start"),
            F.when(F.col("passes"), context).alias("context"),
        )
    )


def _verify_matches(sightings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every occurrence of a ``window``, from ``start`` to before ``end``."""
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= length
    has_room = start.between(0, F.col("n_words") - length)
    words_there = F.slice("context", start - F.col("context_start") + 1, length)
    return (
        lookup_join(sightings, prefixes, ["token"], "inner")
        .filter(F.when(long_enough & has_room, words_there == F.col("window")))
        .select("key", "window", start.alias("start"), (start + length).alias("end"))
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """The union of each document's occurrences, which are at most a few for each of its words."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > covered)
        .withColumn("span", F.count_if("after_gap").over(in_order))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )

"""Probabilistic record linkage between plays with no exact match and catalog songs.

The evidence for a link is the level of name agreement (a *rule*) and the bucketed duration
difference (a *band*). Unresolved plays are unlabeled, so match probabilities are estimated by
target-decoy search (Elias and Gygi, Nature Methods, 2007). Each catalog entry is matched against
the other songs as a decoy, so any match it finds is a false positive. Evidence that is much more
frequent among unresolved tracks than decoys indicates true links, and the excess fraction is its
probability. A larger catalog has more false positives, so it automatically needs stronger evidence.

Probability is monotonic in evidence strength. The entry closest in duration is therefore the best
candidate under each rule, and a track gets the same probability as with exhaustive scoring.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import text
from playmart.model.facts import ID_COLUMNS, LOOKUP_KEY, extract_catalog_entries
from playmart.model.matching import count_plays_by_track
from playmart.operators.dedup import keep_first
from playmart.operators.joins import unknown_to
from playmart.operators.ordered import first_after, last_before, scan
from playmart.operators.rows import all_not_null, union_by_name
from playmart.scratch import materialize

log = logging.getLogger(__name__)

# The normalized fields that must match under each rule, strictest first. ``lead`` is the ``credit``
# without featured artists and ``core`` is the ``title`` without its edition suffix.
RULES = {
    "same_names": ("credit", "lead", "title", "core"),
    "other_credit": ("lead", "title", "core"),
    "other_edition": ("lead", "core"),
    "artist_only": ("lead",),
    "title_only": ("core",),
}

# Maximum duration difference in seconds per band. A final band holds larger and null differences.
BAND_LIMITS = tuple(map(Decimal, ("0", "0.01", "1", "5", "60")))

Evidence = tuple[int, int]


def link_unresolved(
    events: DataFrame, song_records: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per played track with no exact match, with its most probable catalog song.

    ``probability``, ``rule`` and ``length_gap`` describe the best candidate and are null if there
    is none. The song and artist ids are populated only if it reaches ``min_probability``.
    """
    entries = extract_catalog_entries(song_records).filter(all_not_null(*LOOKUP_KEY))
    tracks = _with_blocking_keys(
        unknown_to(count_plays_by_track(events), entries, LOOKUP_KEY)
    )
    # Deduplicate re-releases with the same names and duration so they are not decoys for each other.
    catalog = keep_first(
        _with_blocking_keys(entries), ["blocks", "length"], ID_COLUMNS, ID_COLUMNS
    )
    lookups = materialize(
        union_by_name([tracks, catalog]).withColumn(
            "lookup", F.monotonically_increasing_id()
        ),
        "lookups",
    )
    candidates = materialize(_find_closest_candidates(lookups), "candidates")

    scored = candidates.filter("is_track").withColumn(
        "probability", _fit_link_probability(lookups, candidates)
    )
    best_matches = keep_first(
        scored, ["lookup"], [-F.col("probability"), "rule", "length_gap", *ID_COLUMNS]
    )
    unresolved = lookups.filter(all_not_null("plays")).select(
        "lookup", *LOOKUP_KEY, "plays"
    )
    return unresolved.join(best_matches, "lookup", "left").select(
        *LOOKUP_KEY,
        "plays",
        *(
            F.when(F.col("probability") >= min_probability, F.col(name)).alias(name)
            for name in ID_COLUMNS
        ),
        "probability",
        F.get(F.lit(list(RULES)), "rule").alias("rule"),
        "length_gap",
    )


def estimate_link_probabilities(
    track_counts: Mapping[Evidence, int],
    decoy_counts: Mapping[Evidence, int],
    tracks_per_decoy: float,
) -> dict[Evidence, float]:
    """Estimate the link probability for each (rule, band) from its track and decoy counts.

    The estimate is conservative: it assumes that any track can have a false match, and applies
    add-one smoothing to the decoy counts.
    """
    rule_fields = [set(rule) for rule in RULES.values()]
    estimates = {
        evidence: 1 - (decoy_counts.get(evidence, 0) + 1) * tracks_per_decoy / count
        for evidence, count in track_counts.items()
    }

    def get_monotonic_probability(rule: int, band: int) -> float:
        lower_bounds = (
            p
            for (r, b), p in estimates.items()
            if rule_fields[r] <= rule_fields[rule] and b >= band
        )
        return max([0.0, *lower_bounds])

    rule_band_pairs = product(range(len(RULES)), range(len(BAND_LIMITS) + 1))
    return {
        evidence: get_monotonic_probability(*evidence) for evidence in rule_band_pairs
    }


def _fit_link_probability(lookups: DataFrame, candidates: DataFrame) -> Column:
    """Fit link probabilities and return them as an expression over ``rule`` and ``band``."""
    num_tracks, num_decoys = lookups.agg(F.count("plays"), F.count("song_id")).first()
    counts: dict[bool, dict[Evidence, int]] = {True: {}, False: {}}
    for is_track, rule, band, n in (
        candidates.groupBy("is_track", "rule", "band").count().collect()
    ):
        counts[is_track][rule, band] = n
    probabilities = estimate_link_probabilities(
        counts[True], counts[False], num_tracks / max(num_decoys, 1)
    )

    by_rule = [
        [p for (r, _), p in probabilities.items() if r == rule]
        for rule in range(len(RULES))
    ]
    for name, by_band in zip(RULES, by_rule):
        log.info(
            "Link probability of %s by length band: %s",
            name,
            [round(p, 3) for p in by_band],
        )
    return F.lit(by_rule)[F.col("rule")][F.col("band")]


def _with_blocking_keys(tracks: DataFrame) -> DataFrame:
    """Add ``blocks``: one hash per rule of its normalized fields, or null if any field is empty."""
    artist = F.col("plain_artist")
    song = F.col("plain_song")
    normalized_fields = {
        "credit": artist,
        "lead": text.without_guests(artist),
        "title": song,
        "core": text.without_edition(text.without_guests(song)),
    }
    blocking_keys = (
        F.when(~F.array_contains(F.array(*rule), ""), F.xxhash64(*rule))
        for rule in RULES.values()
    )
    return (
        tracks.withColumn("plain_artist", text.repair_encoding(F.col("artist")))
        .withColumn("plain_song", text.repair_encoding(F.col("song")))
        .withColumn("plain_artist", text.without_case_and_accents(artist))
        .withColumn("plain_song", text.without_case_and_accents(song))
        .withColumns(
            {name: text.only_words(expr) for name, expr in normalized_fields.items()}
        )
        .select(*tracks.columns, F.array(*blocking_keys).alias("blocks"))
    )


def _find_closest_candidates(lookups: DataFrame) -> DataFrame:
    """Find the song closest in duration per track or decoy and ``rule``, excluding self-matches.

    Tracks and entries are sorted together within each block, which avoids a pairwise join even if
    many songs share a name. A candidate is kept only under the strictest rule that it satisfies.
    """
    block_rows = lookups.select(
        "lookup",
        "length",
        "blocks",
        *ID_COLUMNS,
        F.posexplode("blocks").alias("rule", "block"),
    ).filter(all_not_null("block"))
    entry = F.when(all_not_null("song_id"), F.struct("length", "blocks", *ID_COLUMNS))
    with_neighbors = scan(
        block_rows,
        ["rule", "block"],
        ["length", *ID_COLUMNS, "lookup"],
        shorter=last_before(entry),
        longer=first_after(entry),
    )

    def build_candidate(neighbor: Column) -> Column:
        gap = F.abs(neighbor["length"] - F.col("length")).alias("length_gap")
        is_other_song = neighbor.isNotNull() & ~neighbor["song_id"].eqNullSafe(
            F.col("song_id")
        )
        return F.when(
            is_other_song,
            F.struct(gap, *(neighbor[c].alias(c) for c in (*ID_COLUMNS, "blocks"))),
        )

    closest = F.least(
        build_candidate(F.col("shorter")), build_candidate(F.col("longer"))
    )
    lookup_keys = F.col("blocks")
    candidate_keys = F.col("closest.blocks")
    gap = F.col("closest.length_gap")
    strictest_rule = F.coalesce(
        *(F.when(lookup_keys[n] == candidate_keys[n], n) for n in range(len(RULES)))
    )
    bands = (F.when(gap <= limit, band) for band, limit in enumerate(BAND_LIMITS))
    return (
        with_neighbors.withColumn("closest", closest)
        .filter(F.col("rule") == strictest_rule)
        .select(
            "lookup",
            F.col("song_id").isNull().alias("is_track"),
            "rule",
            F.coalesce(*bands, F.lit(len(BAND_LIMITS))).alias("band"),
            *(f"closest.{name}" for name in ("length_gap", *ID_COLUMNS)),
        )
    )

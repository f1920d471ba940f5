"""License detection by compiling marked-up templates into a single word-level automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playmart.llm.batches import encode_utf8
from playmart.llm.license_templates import BASE_TEMPLATES, STANDARD_TEMPLATES, Template
from playmart.llm.words import split_words

_MARKUP = re.compile(r"([\[\]{}|]|<\w+:\d+>)")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_ANY_WORD = None
_START_STATE = 0

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = BASE_TEMPLATES + STANDARD_TEMPLATES,
) -> DataFrame:
    """Add ``n_words`` (the word count) and ``licenses`` (all template matches in ``text``).

    Each match has the ``template`` index, that template's ``label`` and ``confidence``, and
    zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive). Matches may overlap; only
    the longest is returned for each template and start. Every required word must match.

    Null and empty texts have no words and no matches; long texts are not truncated. Rows, including
    duplicates, are processed independently without a shuffle. Existing ``n_words`` and ``licenses``
    columns are overwritten; other columns pass through.
    """
    automaton = TemplateAutomaton(template.markup for template in templates)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        return len(words), [
            (idx, templates[idx].label, templates[idx].confidence, start, end)
            for idx, start, end in automaton.matches(words)
        ]

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN_RESULT_TYPE)

    scan_result = scan_batch(encode_utf8("text"))
    return documents.withColumns(
        {name: scan_result[name] for name in _SCAN_RESULT_TYPE.names}
    )


class TemplateAutomaton:
    """A word-level nondeterministic finite automaton (NFA) that matches multiple templates.

    The NFA is acyclic, so a match attempt consumes no more words than the longest template allows.
    """

    def __init__(self, markups: Iterable[str]):
        self._states = 1
        self._moves: dict[tuple[int, bytes | None], set[int]] = defaultdict(set)
        self._skips: dict[int, set[int]] = defaultdict(set)
        self._accepted: dict[int, int] = {}
        self._anchors: set[bytes] = set()
        for template_idx, markup in enumerate(markups):
            final, anchors = self._compile(
                iter(_MARKUP.split(markup)), _START_STATE, closer=None
            )
            if not anchors:
                raise ValueError(f"A template needs mandatory wording: {markup!r}")
            self._accepted[final] = template_idx
            self._anchors |= anchors
        self._moves = {
            key: self._closure(targets) for key, targets in self._moves.items()
        }
        self._initial = self._closure({_START_STATE})
        self._first_words = {
            word for state, word in self._moves if state in self._initial
        }

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (template index, start, end) of the longest match per template and start offset."""
        if self._anchors.isdisjoint(words):
            return
        for start, word in enumerate(words):
            if word in self._first_words or _ANY_WORD in self._first_words:
                for template_idx, end in sorted(self._ends_from(words, start).items()):
                    yield template_idx, start, end

    def _ends_from(self, words: Sequence[bytes], start: int) -> dict[int, int]:
        ends, states, position = {}, self._initial, start
        while states and position < len(words):
            keys = [
                (state, word)
                for state in states
                for word in (words[position], _ANY_WORD)
            ]
            states = {target for key in keys for target in self._moves.get(key, ())}
            position += 1
            for final in self._accepted.keys() & states:
                ends[self._accepted[final]] = position
        return ends

    def _compile(
        self, tokens: Iterator[str], entry_state: int, closer: str | None
    ) -> tuple[int, set[bytes]]:
        """Compile the alternatives up to ``closer`` and return their exit state and anchor words.

        Every match contains at least one anchor, so texts without any can skip the full scan.
        The anchor set is empty if an alternative can match without any literal word.
        """
        exit_state, state = self._new_state(), entry_state
        anchor_choices: list[list[set[bytes]]] = [[]]
        while (token := next(tokens, None)) != closer:
            if token is None or token in _CLOSING_BRACKETS.values():
                raise ValueError("A template has unbalanced brackets.")
            if token == "|":
                self._skips[state].add(exit_state)
                state = entry_state
                anchor_choices.append([])
            elif token in _CLOSING_BRACKETS:
                next_state, anchors = self._compile(
                    tokens, state, _CLOSING_BRACKETS[token]
                )
                if token == "[":
                    self._skips[state].add(next_state)
                elif anchors:
                    anchor_choices[-1].append(anchors)
                state = next_state
            elif _MARKUP.fullmatch(token):
                state = self._add_gap(state, int(token[:-1].partition(":")[2]))
            else:
                for word in split_words(token.encode()):
                    state = self._add_move(state, word)
                    anchor_choices[-1].append({word})
        self._skips[state].add(exit_state)
        if not all(anchor_choices):
            return exit_state, set()
        longest = (
            max(choices, key=lambda words: min(map(len, words)))
            for choices in anchor_choices
        )
        return exit_state, set().union(*longest)

    def _add_gap(self, state: int, max_words: int) -> int:
        for _ in range(max_words):
            next_state = self._add_move(state, _ANY_WORD)
            self._skips[state].add(next_state)
            state = next_state
        return state

    def _add_move(self, state: int, word: bytes | None) -> int:
        target = self._new_state()
        self._moves[state, word].add(target)
        return target

    def _new_state(self) -> int:
        self._states += 1
        return self._states - 1

    def _closure(self, states: set[int]) -> set[int]:
        """Return the epsilon closure: ``states`` plus those reachable without consuming a word."""
        visited, frontier = set(states), states
        while (
            frontier := {dst for src in frontier for dst in self._skips.get(src, ())}
            - visited
        ):
            visited |= frontier
        return visited

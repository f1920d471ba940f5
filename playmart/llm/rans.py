"""Static rANS (range asymmetric numeral system) entropy coder with interleaved lanes.

Symbol ``i`` is assigned to lane ``i % n_lanes``. All lanes share one stream of 32-bit words, so
each step encodes one symbol per lane in parallel (Duda, "Asymmetric Numeral Systems", 2013; Giesen,
"Interleaved Entropy Coders", 2014). The output starts with the final state of each lane, so a block
can be decoded independently of any preceding data.
"""

from __future__ import annotations

import numpy as np

PRECISION_BITS = 20
SYMBOLS_PER_LANE = 512

_TOTAL = 1 << PRECISION_BITS
_LOWEST_STATE = 1 << 31


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, keeping every positive count positive."""
    seen = counts > 0
    if not 0 < seen.sum() <= _TOTAL:
        raise ValueError(f"A table codes from 1 to {_TOTAL} distinct symbols.")
    frequencies = seen + np.floor(counts / counts.sum() * (_TOTAL - seen.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks of symbols using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = symbols.repeat(self._frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        n_lanes = _lane_count(len(symbols))
        all_states = np.full(n_lanes, _LOWEST_STATE, "<i8")
        words = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            states = all_states[: len(lane_symbols)]
            frequencies = self._frequencies[lane_symbols]
            if not frequencies.all():
                raise ValueError("A symbol has no frequency in the table.")
            renorm_lanes = np.flatnonzero(
                states >> (63 - PRECISION_BITS) >= frequencies
            )
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            states[renorm_lanes] >>= 32
            quotients, remainders = np.divmod(states, frequencies)
            states[:] = (
                (quotients << PRECISION_BITS) + remainders + self._starts[lane_symbols]
            )
        return b"".join([all_states.tobytes(), *reversed(words)])

    def decode(self, data: bytes, n_symbols: int) -> np.ndarray:
        """Decode a block of ``n_symbols`` symbols into little-endian 32-bit integers."""
        n_lanes = _lane_count(n_symbols)
        all_states = np.frombuffer(data, "<i8", n_lanes).copy()
        words = np.frombuffer(data, "<u4", offset=all_states.nbytes)
        symbols = np.empty(n_symbols, "<u4")
        for start in range(0, n_symbols, n_lanes):
            states = all_states[: n_symbols - start]
            slots = states & (_TOTAL - 1)
            lane_symbols = self._symbol_of_slot[slots].astype(np.intp)
            symbols[start : start + n_lanes] = lane_symbols
            states >>= PRECISION_BITS
            states *= self._frequencies[lane_symbols]
            states += slots - self._starts[lane_symbols]
            renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if len(words) or (all_states != _LOWEST_STATE).any():
            raise ValueError("The block was not encoded with this table.")
        return symbols


def _lane_count(n_symbols: int) -> int:
    return max(-(-n_symbols // SYMBOLS_PER_LANE), 1)

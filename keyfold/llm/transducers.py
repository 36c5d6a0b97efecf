"""State machines for byte-level BPE: a byte-to-token transducer and an incremental UTF-8 decoder."""

from collections.abc import Mapping
from itertools import pairwise

MAX_ARCS = 500_000

_NO_TOKEN = 1 << 62


class BpeTransducer:
    """Single-pass, left-to-right BPE encoder that produces the same tokens as merging by rank.

    The underlying transducer chooses token boundaries nondeterministically, and accepts a token only if it would not
    have merged with the previous one. Every input has exactly one accepting path. Determinisation is lazy: each state
    represents all active paths and is keyed by the bytes not yet emitted. An arc emits the common token prefix of
    those paths, so output lags by at most a few tokens, a bound that depends on the vocabulary and not on the text.

    Arcs are built on first use and cached. The caches are cleared at ``max_arcs`` arcs to bound memory usage.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._longest = max(map(len, ranks))
        self._forget()

    def _forget(self) -> None:
        self._arcs: dict[bytes, tuple[tuple[int, ...], int]] = {}
        self._endings: dict[bytes, tuple[int, ...]] = {b"": ()}
        self._neighbours: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode ``piece`` as token ids. A piece in the vocabulary is one token, even if no merges produce it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        token_ids, start = [], 0
        for end in range(2, len(piece) + 1):
            pending = piece[start:end]
            emitted, size = self._arcs.get(pending) or self._build_arc(pending)
            if size:
                token_ids += emitted
                start += size
        token_ids += self._ending(piece[start:])
        return token_ids

    def _build_arc(self, pending: bytes) -> tuple[tuple[int, ...], int]:
        """Return the token ids safe to emit for ``pending`` (a state plus the next byte), and their length in bytes."""
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        common_ids = self._ending(pending)
        for start in range(max(0, len(pending) - self._longest), len(pending)):
            if common_ids and pending[start:] in self._unfinished:
                prefix_ids = self._ending(pending[:start])
                while common_ids != prefix_ids[: len(common_ids)]:
                    common_ids = common_ids[:-1]
        arc = self._arcs[pending] = (
            (common_ids, sum(len(self._tokens[token_id]) for token_id in common_ids))
            if common_ids
            else ((), 0)
        )
        return arc

    def _ending(self, pending: bytes) -> tuple[int, ...]:
        """Return a state's final output: the token ids for its pending bytes at end of input."""
        cached = self._endings.get(pending)
        if cached is not None:
            return cached
        for start in range(max(0, len(pending) - self._longest), len(pending)):
            last_id = self._ranks.get(pending[start:])
            if last_id is not None:
                prefix_ids = self._ending(pending[:start])
                if self._may_follow(prefix_ids[-1] if prefix_ids else -1, last_id):
                    self._endings[pending] = (*prefix_ids, last_id)
                    return self._endings[pending]
        raise ValueError(f"the vocabulary cannot spell {pending!r}")

    def _may_follow(self, left: int, right: int) -> bool:
        """Check whether merging the two tokens' bytes reproduces the same pair. -1 marks the start of a piece."""
        pair_key = left << 32 | right
        if pair_key not in self._neighbours:
            tokens = [
                self._tokens[token_id] for token_id in (left, right) if token_id >= 0
            ]
            self._neighbours[pair_key] = (
                merge_by_rank(b"".join(tokens), self._ranks) == tokens
            )
        return self._neighbours[pair_key]


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair forms a token."""
    parts = [data[pos : pos + 1] for pos in range(len(data))]
    pair_ranks = [ranks.get(left + right, _NO_TOKEN) for left, right in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_TOKEN:
        pos = pair_ranks.index(min_rank)
        parts[pos] += parts.pop(pos + 1)
        del pair_ranks[pos]
        if pos:
            pair_ranks[pos - 1] = ranks.get(parts[pos - 1] + parts[pos], _NO_TOKEN)
        if pos < len(pair_ranks):
            pair_ranks[pos] = ranks.get(parts[pos] + parts[pos + 1], _NO_TOKEN)
    return parts


# UTF-8 lead bytes that restrict the second byte to a narrower range than 0x80-0xBF.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATION_BYTES = range(0x80, 0xC0)


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers incomplete characters across arbitrary chunk boundaries.

    Malformed bytes are replaced with U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        # Any lead byte resets the state machine, so the final state depends only on the last three bytes.
        bytes_needed = 0
        valid_range = _CONTINUATION_BYTES
        lead_pos = len(data)
        for pos in range(max(0, len(data) - 3), len(data)):
            byte = data[pos]
            if bytes_needed and byte in valid_range:
                bytes_needed = bytes_needed - 1
                valid_range = _CONTINUATION_BYTES
            elif 0xC2 <= byte <= 0xF4:
                bytes_needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                lead_pos = pos
                valid_range = _SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
            else:
                bytes_needed = 0
        decode_end = lead_pos if bytes_needed else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")

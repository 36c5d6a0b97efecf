"""Byte-level BPE encoding and decoding of text columns, with tiktoken-compatible token ids.

Rows are independent, so no shuffle is needed. The vocabulary is broadcast, and each worker lazily builds its own
transducer. Letter and digit classes follow Unicode 16, as in tiktoken.
"""

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.batches import sizes_to_offsets, slice_text_batches
from keyfold.llm.transducers import BpeTransducer, Utf8StreamDecoder

# Standard pre-tokenisation pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16, which the regex package recognises but tiktoken does not.
NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Match a single range first: it rejects most text much faster than the full character class.
_NEWER = re.compile(
    f"[{NEWER_CHARACTERS[0]}-{NEWER_CHARACTERS[-1]}](?<=[{NEWER_CHARACTERS}])"
)

MAX_VOCABULARY_BYTES = 64 << 20
PIECE_CACHE_SIZE = 400_000
IDS_PER_STEP = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its id per line."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class _PieceIdCache(dict):
    """Cache of packed token ids for recently seen pieces. Most pieces in a text are repeated words."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = BpeTransducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= 32:
            self[piece] = packed_ids
        return packed_ids


class Codec:
    """In-process BPE encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)

    @cached_property
    def _pieces(self) -> _PieceIdCache:
        return _PieceIdCache(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing replacement character for out-of-vocabulary ids."""
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [
                tokens.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
                for rank in range(max(tokens) + 2)
            ]
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenise text, treating letters and digits added after Unicode 16 as unassigned code points."""
        masked = text if text.isascii() else _NEWER.sub("\uffff", text)
        if masked == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.int32
        )

    def decode_stream(self, chunks: Iterable[np.ndarray | list[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of token ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            tokens = self._tokens.take(
                np.minimum(np.int32(ids).view(np.uint32), len(self._tokens) - 1)
            )
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.finish()

    def decode(self, ids: np.ndarray) -> str:
        return "".join(
            self.decode_stream(
                ids[i : i + IDS_PER_STEP] for i in range(0, len(ids), IDS_PER_STEP)
            )
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        id_arrays = [self.encode(text.as_py() or "") for text in texts]
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in id_arrays]), np.concatenate(id_arrays)
        )

    def decode_all(self, id_arrays: pa.Array) -> pa.Array:
        texts = [
            self.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else ""
            for ids in id_arrays
        ]
        return pa.array(texts, pa.string())


def _get_worker_codec(shared: Broadcast) -> Codec:
    """Return the worker's codec, cached on the broadcast value so its transducer arcs are reused across tasks."""
    if "codec" not in shared.value:
        shared.value["codec"] = Codec(shared.value["ranks"], shared.value["pattern"])
    return shared.value["codec"]


class Tokenizer:
    """BPE tokeniser backed by a broadcast vocabulary. Special token strings are encoded as ordinary text.

    Null or empty text encodes to an empty list, and a null or empty list decodes to an empty string. Unknown ids,
    null ids and invalid UTF-8 become U+FFFD. Text is never truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        vocab_broadcast = spark.sparkContext.broadcast(
            {"ranks": read_ranks(ranks_path), "pattern": pattern}
        )
        self._codec = partial(_get_worker_codec, vocab_broadcast)

    def encode(self, text: Column | str) -> Column:
        return self._applied(Codec.encode_all, "array<int>")(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        return self._applied(Codec.decode_all, "string")(ids)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode every row regardless of its id, returning ``doc_id``, token ``ids`` and ``decoded`` text.

        Both steps run in one worker, which ``decode(encode(...))`` cannot do when the ids are also selected.
        """
        get_codec = self._codec

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = get_codec()
            for batch in slice_text_batches(batches):
                ids = codec.encode_all(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "decoded": codec.decode_all(ids),
                    }
                )

        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        return texts_df.mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded string"
        )

    def _applied(
        self, method: Callable[[Codec, pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        get_codec = self._codec

        @F.arrow_udf(return_type)
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = get_codec()
            return (method(codec, batch) for batch in batches)

        return apply

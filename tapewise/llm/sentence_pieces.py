"""Encode and decode text with a SentencePiece BPE vocabulary (Kudo and Richardson, 2018).

Encoding starts from single characters. A priority queue holds every adjacent pair of symbols that forms a vocabulary
piece, ordered by that piece's score. The best pair is merged and the two new adjacent pairs are queued, until the
queue is empty. *User-defined* pieces are matched beforehand and never merged. *Unused* pieces can be intermediate
merges, but are split again if they remain in the result.

Two characters can only be merged if they are adjacent in some piece. Splitting text at all other positions gives
short, frequently repeated *segments*, so each worker runs BPE once per distinct segment. In every Arrow batch, all new
BPE results are validated against the ``sentencepiece`` library before use. No shuffle is required.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline

from tapewise.functions.sql import quoted
from tapewise.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from tapewise.llm.texts import sliced_udf

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"

# Appending this to a serialized model disables its character map, dummy prefix and whitespace trimming.
NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

# Protobuf field numbers for the model's pieces and a piece's type, followed by two piece type values.
PIECES_FIELD, KIND_FIELD = 1, 3
USER_DEFINED, UNUSED = 4, 5

# Protobuf wire types: varint, length-delimited, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
WIRE_TYPE_SIZES = {1: 8, 5: 4}

SLICE_BYTES = 2**21

# A worker clears its segment cache at roughly this size. Each entry counts as its content plus a fixed overhead.
MEMORY_BYTES = 160 * 2**20
ENTRY_BYTES = 130


def merge_pairs(text: str, costs: Mapping[str, float]) -> list[str]:
    """Apply BPE merges and return the remaining symbols. The lowest-cost pair merges first, leftmost on ties.

    Symbols form a linked list over text positions. A heap entry is stale, and skipped, if its span no longer
    consists of exactly two symbols.
    """
    size, get_cost = len(text), costs.get
    end_of = [*range(1, size + 1), -1]
    start_of = list(range(-1, size))
    heap = [
        (cost, i, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = end_of[start]
        if end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, size, start
        if start and (cost := get_cost(text[start_of[start] : end])) is not None:
            heappush(heap, (cost, start_of[start], end))
        if end < size and (cost := get_cost(text[start : end_of[end]])) is not None:
            heappush(heap, (cost, start, end_of[end]))
    symbols, start = [], 0
    while start < size:
        symbols.append(text[start : (start := end_of[start])])
    return symbols


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        value_or_size = (
            _read_varint(stream)
            if wire_type in (VARINT, DELIMITED)
            else WIRE_TYPE_SIZES[wire_type]
        )
        yield field, (
            value_or_size if wire_type == VARINT else stream.read(value_or_size)
        )


def _read_piece_types(model: bytes) -> list[int | None]:
    """Return each piece's type, or None if unset. The library has no API for identifying user-defined pieces."""
    return [
        dict(_iter_protobuf_fields(piece)).get(KIND_FIELD)
        for field, piece in _iter_protobuf_fields(model)
        if field == PIECES_FIELD
    ]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder with a cache of encoded segments."""

    def __init__(self, model: bytes, memory_bytes: int = MEMORY_BYTES):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.segment_library = SentencePieceProcessor(
            model_proto=model + NO_NORMALIZATION
        )
        self.ids, self.costs, self.byte_ids, self.unknown = (
            {},
            {},
            {},
            self.library.unk_id(),
        )
        special_pieces = {USER_DEFINED: set(), UNUSED: set()}
        for piece_id, piece_type in enumerate(_read_piece_types(model)):
            piece = self.library.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if piece_type in special_pieces:
                special_pieces[piece_type].add(piece)
            if self.library.is_byte(piece_id):
                self.byte_ids[int(piece.strip("<>"), 16)] = piece_id
            elif not (
                self.library.is_control(piece_id) or self.library.is_unknown(piece_id)
            ):
                self.ids[piece], self.costs[piece] = piece_id, -self.library.get_score(
                    piece_id
                )
        pattern = "|".join(
            map(re.escape, sorted(special_pieces[USER_DEFINED], key=len, reverse=True))
        )
        self.user_defined = re.compile(f"({pattern})") if pattern else None
        self.unused = special_pieces[UNUSED]
        # Never split before a UTF-8 continuation byte.
        self.separable = np.arange(2**16) & 0xC0 != 0x80
        data, offsets = from_binary_array(pa.array(list(self.ids)))
        self.separable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
        self.known = {}
        self.known_bytes = 0
        self.memory_bytes = memory_bytes

    def _usable_parts(self, symbol: str) -> list[str]:
        """Recursively split an unused symbol by rerunning BPE without its final merge. Other symbols stay whole."""
        if symbol not in self.unused or len(symbol) == 1:
            return [symbol]
        spans = {
            symbol[start:end] for end in range(len(symbol) + 1) for start in range(end)
        } - {symbol}
        children = merge_pairs(
            symbol, {span: self.costs[span] for span in spans if span in self.costs}
        )
        return [part for child in children for part in self._usable_parts(child)]

    def _symbols(self, segment: str) -> list[str]:
        symbols = []
        for i, part in enumerate(
            self.user_defined.split(segment) if self.user_defined else [segment]
        ):
            symbols += [part] if i % 2 else merge_pairs(part, self.costs)
        return (
            [part for symbol in symbols for part in self._usable_parts(symbol)]
            if self.unused
            else symbols
        )

    def _segment_ids(self, segment: str) -> list[int]:
        ids = []
        for symbol in self._symbols(segment):
            if (
                piece_id := self.ids.get(symbol)
            ) is not None and symbol not in self.unused:
                ids.append(piece_id)
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        return ids

    def checked_ids(self, segments: list[str]) -> list[list[int]]:
        """Return the token ids for each segment, raising ``ValueError`` if they differ from the library's."""
        encoded = list(map(self._segment_ids, segments))
        for segment, actual, expected in zip(
            segments, encoded, self.segment_library.encode(segments, num_threads=1)
        ):
            if actual != expected:
                raise ValueError(
                    f"Merging {segment[:80]!r} by score disagrees with sentencepiece. "
                    "The model must be of the merge type."
                )
        return encoded

    def _recall(self, segments: list[str]) -> pa.Array:
        """Return one binary row of token ids per distinct segment, encoding and caching any cache misses."""
        if self.known_bytes > self.memory_bytes:
            self.known, self.known_bytes = {}, 0
        encoded = list(map(self.known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self.checked_ids([segments[i] for i in cache_misses])
        ):
            encoded[i] = self.known[segments[i]] = array("i", ids).tobytes()
        self.known_bytes += sum(
            ENTRY_BYTES + len(segments[i]) + len(encoded[i]) for i in cache_misses
        )
        return pa.array(encoded, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Apply the model's normalization and return the token ids for each text."""
        normalized = [
            self.library.normalize(text or "").replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = from_binary_array(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        distinct_segments = (
            segments.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, offsets = from_binary_array(
            self._recall(distinct_segments).take(segments.indices), np.int32
        )
        offsets = offsets[np.searchsorted(segment_offsets, text_offsets)]
        if not self.byte_ids:
            ids, offsets = self._join_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def _join_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into a single id."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    def decode(self, token_ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids with the library, returning None for null rows."""
        id_lists = token_ids.to_numpy(zero_copy_only=False)
        return [
            (
                None
                if ids is None
                else self.library.decode(ids.tolist()) if len(ids) else ""
            )
            for ids in id_lists
        ]


def _with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in names),
        inline(F.array(struct)),
    )


class SentencePieceTokenizer:
    """Tokenize DataFrames with the vocabulary in ``model_file``. Requires ``sentencepiece``.

    The file is read on the driver and broadcast to the executors. A model is rejected up front if BPE and the
    library encode its own pieces differently, as happens with a unigram model.

    All methods preserve every row, including duplicates, and every column except the output columns they
    overwrite. An empty input produces an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = Path(model_file).read_bytes()
        codec = PieceCodec(model)
        codec.checked_ids(list(codec.ids))
        self.size = codec.library.get_piece_size()
        self._shared = spark.sparkContext.broadcast({"model": model})

    def _worker_coder(self) -> Callable[[], PieceCodec]:
        broadcast = self._shared

        # Python workers retain broadcast values between tasks, so the codec and its cache are reused too.
        def get_codec() -> PieceCodec:
            if "coder" not in broadcast.value:
                broadcast.value["coder"] = PieceCodec(broadcast.value["model"])
            return broadcast.value["coder"]

        return get_codec

    def encode(self, df: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Tokenize the full ``text`` of each row into an ``ids`` column, without BOS or EOS tokens.

        ``with_decoded`` also adds the ``decoded`` text in the same pass. Null or empty text yields an empty array,
        and invalid UTF-8 bytes become replacement characters. When scores tie, the leftmost pair merges first.
        Encoding n characters takes O(n log n) time in the worst case, even for text without spaces.
        """
        get_codec = self._worker_coder()
        fields = (
            {"ids": "array<int>", "decoded": "string"}
            if with_decoded
            else {"ids": "array<int>"}
        )

        def encode_batch(texts: pa.Array) -> list:
            ids = get_codec().encode(texts)
            return [ids, get_codec().decode(ids)] if with_decoded else [ids]

        encode_udf = sliced_udf(
            encode_batch, ", ".join(map(" ".join, fields.items())), SLICE_BYTES
        )
        return _with_struct_fields(
            df, encode_udf(expr("make_valid_utf8(string(text))")), list(fields)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into ``decoded``, which is null if the array is null or any id is null or out of range."""
        get_codec = self._worker_coder()

        @arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return pa.array(get_codec().decode(ids), pa.string())

        valid_ids_sql = (
            f"if(forall(ids, _id -> _id BETWEEN 0 AND {self.size - 1}), ids, NULL)"
        )
        return _with_struct_fields(
            df,
            F.struct(
                decode_udf(expr(valid_ids_sql).cast("array<int>")).alias("decoded")
            ),
            ["decoded"],
        )

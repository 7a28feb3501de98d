"""SentencePiece BPE encoding by backtracking, and decoding. Neither requires a shuffle.

A sequence of pieces is a valid BPE encoding if and only if re-encoding each adjacent pair on its own yields the same
pair. The encoder therefore takes the longest piece at the current position, found by an Aho-Corasick automaton,
tries shorter ones until one is compatible with the previous piece, and backtracks if none is. A bitset of failed
positions keeps the running time linear.

No piece can span two characters that are never adjacent in the vocabulary. Texts are split at all such boundaries
into segments, roughly words, and each distinct segment is encoded once per worker.
"""

import math
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustermill.kernels.arrays import to_list_array, offsets
from clustermill.llm.frames import annotate, share
from clustermill.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from clustermill.llm.words import as_bytes

MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_PART_BYTES = 48

_SPACE_MARK = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` without BOS or EOS tokens.

    A null or empty text has no ids. Ties between merges go to the leftmost, and out-of-vocabulary characters use
    byte fallback. Rows are encoded independently, so null ids and duplicate rows do not affect the result.
    """
    encoder = share(docs.sparkSession, Encoder(model))
    return annotate(
        docs, ["text"], "ids array<int>", lambda texts: [encoder.value.encode(texts)]
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``.

    A null or empty array decodes to an empty string, and control pieces produce no output. A null or
    out-of-vocabulary id decodes as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    decoder = share(encoded.sparkSession, Decoder(model))
    return annotate(
        encoded, ["ids"], "decoded string", lambda ids: [decoder.value.decode(ids)]
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``decoded``. Uses one Python worker per task; separate steps would use two."""
    codec = share(docs.sparkSession, (Encoder(model), Decoder(model)))

    def round_trip(texts: pa.Array) -> list:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return annotate(
        docs, ["text"], "ids array<int>, decoded string", round_trip, keep_inputs=False
    )


class Encoder:
    """Encodes batches of texts. Pieces are stored with plain spaces in place of the model's space marker."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.pieces, model.types)))
        self.ids = {
            piece.replace(_SPACE_MARK, " "): i
            for i, (piece, kind) in vocab
            if kind == NORMAL
        }
        self.byte_ids = {
            _byte_value(piece): i for i, (piece, kind) in vocab if kind == BYTE
        }
        self.scores = {piece: model.scores[i] for piece, i in self.ids.items()}
        self.prefix = " " if model.adds_space else ""

        # Index only pieces that BPE merges can produce; a single character is always available as a fallback.
        reachable = {
            piece
            for piece in self.ids
            if len(piece) > 1 and self.merge(piece) == [piece]
        }
        self.next_shorter = {
            piece: next(
                (n for n in range(len(piece) - 1, 1, -1) if piece[:n] in reachable), 1
            )
            for piece in reachable
        }
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for piece in reachable:
            self.automaton.add_word(piece)
            piece_bytes = np.frombuffer(piece.encode(), np.uint8)
            self.may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self.automaton.make_automaton()
        self.known_pairs: dict[str, bool] = {}
        self.known_parts: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        normalised = (
            text.decode(errors="replace").replace(_SPACE_MARK, " ")
            for text in as_bytes(texts)
        )
        prefixed = [
            (self.prefix + text).encode() if text else b"" for text in normalised
        ]
        text_offsets = offsets([len(text) for text in prefixed])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed_ids = [
            self.known_parts.get(seg) or self._encode_part(seg)
            for seg in segments.dictionary.to_pylist()
        ]
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids = to_list_array(
            lengths, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def split(self, segment: str) -> list[str]:
        """Split ``segment`` into pieces by backtracking."""
        longest_match = [1] * (len(segment) + 1)
        for last, length in self.automaton.iter(segment) if self.next_shorter else ():
            longest_match[last + 1 - length] = length
        failed = bytearray(len(segment) // 8 + 1)
        pieces, start, length = [], 0, longest_match[0]
        while start < len(segment):
            end = start + length
            piece = segment[start:end]
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not pieces or self._compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                start, length = end, longest_match[end]
                continue
            while len(piece) == 1:
                failed[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
            length = self.next_shorter[piece]
        return pieces

    def merge(self, text: str) -> list[str]:
        """Tokenise a short text with standard BPE: merge the highest-scoring adjacent pair until no merge applies."""
        get_score, pieces = self.scores.get, list(text)
        pair_scores = [
            get_score(text[i : i + 2], -math.inf) for i in range(len(text) - 1)
        ]
        while (best_score := max(pair_scores, default=-math.inf)) > -math.inf:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], -math.inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], -math.inf)
        return pieces

    def _compatible(self, left: str, right: str) -> bool:
        cache_key = f"{left}{_SPACE_MARK}{right}"
        is_compatible = self.known_pairs.get(cache_key)
        if is_compatible is None:
            is_compatible = _cache_put(
                self.known_pairs, cache_key, self.merge(left + right) == [left, right]
            )
        return is_compatible

    def _encode_part(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece in self.split(segment.decode()):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return (
            ids.tobytes()
            if len(segment) > MAX_CACHED_PART_BYTES
            else _cache_put(self.known_parts, segment, ids.tobytes())
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_byte_value(piece)])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_surface}
                .get(kind, piece.replace(_SPACE_MARK, " "))
                .encode()
            )

        self.surfaces = pa.array(
            map(decode_piece, model.pieces, model.types), pa.large_binary()
        )
        self.has_added_space = np.array(
            [model.adds_space and piece[0] == _SPACE_MARK for piece in model.pieces]
        )
        self.unknown = model.types.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list, stripping the dummy prefix space from its first non-empty piece."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        _, ends, data = self.surfaces.take(ids).buffers()
        ends, data = np.frombuffer(ends, np.int64, len(ids) + 1), data.to_pybytes()
        text_offsets = ends[offsets(id_lists.value_lengths().fill_null(0).to_numpy())]
        starts = text_offsets[:-1].copy()
        stops = text_offsets[1:]
        non_empty = starts < stops
        starts[non_empty] += self.has_added_space[
            ids[np.searchsorted(ends, starts[non_empty], side="right") - 1]
        ]
        # A control piece produces no output, but the bytes on either side must not combine into one character.
        splits = ends[1:][np.diff(ends) == 0]
        splits_by_text = (
            splits[a:b].tolist()
            for a, b in zip(
                splits.searchsorted(starts, "right"), splits.searchsorted(stops)
            )
        )
        return [
            "".join(
                _decode_utf8_lossy(data[a:b])
                for a, b in zip([start, *text_splits], [*text_splits, stop])
            )
            for start, text_splits, stop in zip(
                starts.tolist(), splits_by_text, stops.tolist()
            )
        ]


def _byte_value(piece: str) -> int:
    """Parse the byte value of a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _cache_put[K, V](cache: dict[K, V], key: K, value: V) -> V:
    """Cache and return ``value``, clearing the cache first if it is full."""
    if len(cache) >= MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value

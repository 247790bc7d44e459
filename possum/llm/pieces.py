"""Texts as ids of a sentence-piece model, with the place of every piece in the original text.

A text is normalised first: at each place the longest entry of the model's compiled character map
is replaced, spaces become ``▁``, and for every byte that comes out its source is recorded. The
pieces of the normalised text are then projected back through that record, so each one names the
bytes of the original that it stands for.

No piece holds a ``▁`` after another character, unless the model says otherwise, so a text falls
apart at its single spaces, and the pieces of a word are found once for many texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from possum.llm.ragged import slices, take_ranges

SPACE = "▁"
_END_SPACES = re.compile(rb"(?: |\xe2\x96\x81)+\Z")
_ENCODERS: dict[str, PieceEncoder] = {}
SLICE_BYTES = 3_000_000  # texts whose words are looked up together


def _has_single_spaces(text: str) -> bool:
    """Whether a text has words, and one space between any two of them, so that it can be cut there."""
    return text != "" and text[0] != " " and text[-1] != " " and "  " not in text and SPACE not in text


class CharacterMap:
    """The replacements of a model's normalisation, a trie over UTF-8 bytes.

    The compiled form is the trie's size in bytes, its units (a double array of 32-bit integers)
    and the replacements, each closed by a zero byte, to which the leaves point.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest entry that starts at ``at``, or of one character, and what replaces it."""
        first = data[at]
        length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        found, new = length, data[at:at + length]
        node, unit = 0, self.units[0] if self.units else 0
        for end in range(at, len(data) if self.units else at):
            node ^= (unit >> 10) << ((unit & 0x200) >> 6) ^ data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            if unit & 0x100:  # an entry ends here; its value is the node's first child
                text = self.units[node ^ (unit >> 10) << ((unit & 0x200) >> 6)] & 0x7FFFFFFF
                found, new = end + 1 - at, self.texts[text:self.texts.index(b"\0", text)]
        return found, new


class PieceEncoder:
    """Gives the ids that the model file's own library gives, and where each piece comes from."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if not spec.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{model_file}: only models that write a space as a leading {SPACE} are supported")
        self.prefix, self.trims = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.map = CharacterMap(spec.precompiled_charsmap)
        # texts reach the library normalised
        spec.precompiled_charsmap, spec.remove_extra_whitespaces = b"", False
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.piece_bytes = np.array([0 if piece.type == piece.UNKNOWN else 1 if piece.type == piece.BYTE else len(piece.piece.encode())
                                     for piece in model.pieces], dtype=np.int32)
        self.source_bytes = np.array([1 if piece.type == piece.BYTE else len(piece.piece.replace(SPACE, " ").encode())
                                      for piece in model.pieces], dtype=np.int32)
        own = [piece for piece in model.pieces if piece.type == piece.USER_DEFINED]
        self.by_word = self.prefix and model.trainer_spec.byte_fallback and not (self.map.units or self.trims or own) and not any(
            SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts, one after the other, and how many each has."""
        rows = self.library.encode(texts, num_threads=1)
        lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        return np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(lengths.sum())), lengths

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts with single spaces between words, from those of all different words."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        different = words.flatten().dictionary_encode()
        ids, lengths = self._ids(different.dictionary.to_pylist())
        starts, number = np.cumsum(lengths) - lengths, different.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths[number])))[words.offsets.to_numpy()]
        return np.split(take_ranges(ids, starts[number], lengths[number]), ends[1:-1])

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text without ``▁``, and the source offset of each of its bytes and of its end."""
        if not (self.map.units or self.trims):
            return data, np.arange(len(data) + 1)
        parts, sources, at, after_space = [], [], 0, self.trims
        while at < len(data):
            length, new = self.map.longest(data, at)
            if after_space:
                new = new.lstrip(b" ")
            parts.append(new)
            sources.extend([at] * len(new))
            after_space = self.trims and (new.endswith(b" ") or (after_space and not new))
            at += length
        whole = b"".join(parts)
        kept = len(_END_SPACES.sub(b"", whole)) if self.trims else len(whole)
        return whole[:kept], np.array([*sources, at][:kept + 1])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and one offset more than ids: piece k stands for the original's bytes
        from offset k to offset k + 1."""
        plain = [self.by_word and _has_single_spaces(text) for text in texts]
        words = iter(self._by_word([text for text, is_plain in zip(texts, plain) if is_plain]) if any(plain) else [])
        return [self._with_spaces_only(next(words)) if is_plain else self._aligned(text) for text, is_plain in zip(texts, plain)]

    def _with_spaces_only(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets where normalisation only puts a space first, which has no source, and writes ``▁``."""
        offsets = np.cumsum(np.concatenate(([0], self.source_bytes[ids]))) - 1
        offsets[0] = 0
        return ids, offsets

    def _aligned(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Offsets through the record that normalisation keeps."""
        data, source = self.normalise(text.encode())
        if not data:
            return np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        ids, _ = self._ids([data.decode()])
        sizes = self.piece_bytes[ids]
        if (sizes == 0).any():  # an unknown piece covers as much as its own text
            sizes = np.array([len(piece.encode()) for piece in self.library.encode(data.decode(), out_type=str)])
        return ids, self._project(data, source, sizes)

    def _project(self, data: bytes, source: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Source offsets of pieces that cover ``sizes`` bytes of a text whose spaces are ``▁``."""
        widths = np.where(np.frombuffer(data, dtype=np.uint8) == 0x20, len(SPACE.encode()), 1)
        prefix = np.repeat(source[:1], len(SPACE.encode()) * self.prefix)
        return np.concatenate((prefix, np.repeat(source[:-1], widths), source[-1:]))[np.concatenate(([0], np.cumsum(sizes)))]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every whole text of ``docs`` (``doc_id``, ``text``), and the text that they spell.

    Returns ``doc_id``, ``ids``, ``offsets`` and ``decoded``. ``offsets`` holds one value more than
    ``ids``: piece k stands for the text's UTF-8 bytes from ``offsets[k]`` to ``offsets[k + 1]``.
    A null or empty text has no ids. Repeated rows stay, and rows without a doc_id keep null.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(model_file) or _ENCODERS.setdefault(model_file, PieceEncoder(model_file))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                                    pa.array(np.concatenate(values).astype(np.int32))) for values in zip(*rows)]
                decoded = pa.array([encoder.decode(ids) for ids, _ in rows], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, decoded], names=["doc_id", "ids", "offsets", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, offsets array<int>, decoded string")

"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

The text is normalised by the longest prefixes that the model's compiled
character map knows, and each normalised character remembers the source
bytes it came from. Pieces are consecutive runs of normalised characters,
so their source spans follow from their lengths.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lapsewatch.llm.frames import with_columns_in_arrow

SPACE = "▁"
BYTE = 6


class CharacterMap:
    """The compiled character map of a model: byte strings and what replaces them.

    The format is a 4-byte length, a double-array trie of that many bytes,
    then the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self._starts: dict[str, bool] = {}

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, int, int]:
        """Longest known prefix of ``text[at:]``: its length (0: none), its value, bytes followed."""
        if not self.units:
            return 0, 0, 0
        node, length, value, followed = self._jump(self.units[0]), 0, 0, 0
        for k in range(at, len(text)):
            node ^= text[k]
            unit = self.units[node]
            if unit & 0x800000FF != text[k]:
                break
            followed = k + 1 - at
            node ^= self._jump(unit)
            if unit >> 8 & 1:
                length, value = followed, self.units[node] & 0x7FFFFFFF
        return length, value, followed

    def begins(self, character: str) -> bool:
        """Whether any known prefix begins with ``character``."""
        if character not in self._starts:
            raw = character.encode()
            self._starts[character] = self.longest_prefix(raw, 0)[2] == len(raw)
        return self._starts[character]

    def replacement(self, value: int) -> str:
        return self.replacements[value:self.replacements.index(b"\0", value)].decode()


def _character_starts(text: str) -> np.ndarray:
    """Byte offset of every character of ``text`` and, last, its length in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(np.int32)


class PieceModel:
    """A SentencePiece model with offsets into the original text."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        kinds = np.array([p.type for p in proto.pieces])
        # A character without a piece becomes one piece per byte; only the first counts as the character.
        self.is_byte = kinds == BYTE
        self.characters = np.array([len(p.piece) if p.type != BYTE else not 0x80 <= int(p.piece[3:5], 16) < 0xC0
                                    for p in proto.pieces], np.int32)

    def normalised(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text; per character, begin and end of its source in bytes."""
        at = _character_starts(text)
        begins, ends, out = at[:-1], at[1:], text
        changing = [c for c in set(text) if self.map.begins(c)] if self.map.units else []
        if changing:
            raw, parts, b, e, done = text.encode(), [], [], [], 0
            for m in re.finditer("[" + re.escape("".join(changing)) + "]", text):
                if m.start() < done:
                    continue
                length, value, _ = self.map.longest_prefix(raw, int(at[m.start()]))
                if length:
                    new = self.map.replacement(value)
                    stop = int(np.searchsorted(at, at[m.start()] + length))
                    parts += [text[done:m.start()], new]
                    b += [at[done:m.start()], np.full(len(new), at[m.start()])]
                    e += [at[done + 1:m.start() + 1], np.full(len(new), at[stop])]
                    done = stop
            out = "".join([*parts, text[done:]])
            begins, ends = np.concatenate([*b, at[done:-1]]), np.concatenate([*e, at[done + 1:]])
        if self.spec.remove_extra_whitespaces:
            space = np.frombuffer(out.encode("utf-32-le"), "<u4") == 32
            keep = ~space
            keep[1:] |= ~space[:-1]
            if len(keep) and space[-1]:
                keep[np.flatnonzero(~space)[-1] + 1 if not space.all() else 0:] = False
            out = "".join(itertools.compress(out, keep))
            begins, ends = begins[keep], ends[keep]
        if out and self.spec.add_dummy_prefix:
            out = " " + out
            begins, ends = np.append(begins[:1], begins), np.append(begins[:1], ends)
        return out.replace(" ", SPACE) if self.spec.escape_whitespaces else out, begins, ends

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text, its ids as the library gives them and begin and end of each piece's source."""
        out = []
        for text, found in zip(texts, self.library.encode(texts, num_threads=1)):
            _, begins, ends = self.normalised(text)
            ids = np.array(found, np.int32)
            lengths = self.characters[ids]
            if self.library.unk_id() in found:
                pieces = self.library.encode(text, out_type=str)
                lengths = np.where(self.is_byte[ids], lengths, np.array([len(p) for p in pieces], np.int32))
            if len(ids):
                stop = np.cumsum(lengths)
                start = np.where(self.is_byte[ids], stop - 1, stop - lengths)
                begins, ends = begins[start].astype(np.int32), ends[stop - 1].astype(np.int32)
            out.append((ids, begins, ends))
        return out


@functools.lru_cache(maxsize=4)
def piece_model(path: str) -> PieceModel:
    """The model in a file; each Python process reads it once."""
    return PieceModel(path)


def _shipped(spark: SparkSession, model: str) -> str:
    """Send the model file to every executor with the job; its name there."""
    spark.sparkContext.addFile(model)
    return model.rstrip("/").rsplit("/", 1)[-1]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))


def encode_pieces(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """Add ``ids``, ``begins`` and ``ends``: the pieces of each whole text and their source bytes.

    ``model`` is a SentencePiece model file that the driver can read. Ids
    equal those of the library, without begin or end marks. A piece stands
    for the bytes ``begins`` to ``ends`` of the UTF-8 text; the space put
    before the text has none. With ``decoded`` the text that the library makes
    of the ids is added too, in the same pass.

    NULL and empty texts have no pieces and an empty ``decoded``. Repeated
    rows get equal results, an empty table gives an empty table. The new
    columns replace columns of these names.
    """
    name = _shipped(docs.sparkSession, model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        pieces = piece_model(SparkFiles.get(name))
        found = pieces.encode([t or "" for t in texts.to_pylist()])
        columns = [_lists([f[k] for f in found]) for k in range(3)]
        if decoded:
            columns.append(pa.array([pieces.library.decode(f[0].tolist()) if len(f[0]) else "" for f in found], pa.string()))
        return columns

    added = "ids array<int>, begins array<int>, ends array<int>" + (", decoded string" if decoded else "")
    return with_columns_in_arrow(docs, "text", added, encode)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``: the text that the library makes of ``ids``; empty for NULL or no ids.

    Replaces a column of this name. An empty table gives an empty table.
    """
    name = _shipped(encoded.sparkSession, model)

    def decode(ids: pa.Array) -> pa.Array:
        library = piece_model(SparkFiles.get(name)).library
        return pa.array([library.decode(i.values.to_numpy().tolist()) if i.is_valid and len(i) else ""
                         for i in ids], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))

"""SentencePiece encoding that keeps the place of every piece in the original text.

Texts are normalised here, by the longest prefixes in the model's compiled character map, and
the source of every normalised byte is recorded. The library then splits the normalised text
into pieces, whose borders are projected back to bytes of the original.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from tessera.sources.tables import read_dataset_table

_MARK = "▁"  # stands for a space in pieces
_BYTE_PIECE, _UNKNOWN, _USER_DEFINED = 6, 2, 4  # kinds of pieces in a model file


class CharacterMap:
    """Replacements of byte sequences: a double-array trie followed by zero-ended strings."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.strings = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``text`` from ``at``, and its replacement."""
        node, found = 0, None
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        if not self.units:
            return None
        node ^= step(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.strings[found[1] : self.strings.index(b"\0", found[1])])


class PieceEncoder:
    """A model's normaliser with source alignment, and its pieces."""

    most = 60 << 20  # bytes of words remembered at a time
    longest = 200  # characters of a word worth remembering

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        if any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.rules = model_format.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.width = np.array([1 if p.type == _BYTE_PIECE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), -1)
        # If no piece goes on after a word's end, words can be split one by one, and only once.
        apart = all(_MARK not in p.piece.lstrip(_MARK) and (len(p.piece) == 1 or "\n" not in p.piece) for p in proto.pieces)
        # Nor need punctuation stay with the letters before it, if none of the pieces joins them.
        known = {p.piece for p in proto.pieces}
        odd = {c for piece in known for c in piece if re.match(r"[^\W\d_]", c) and not c.isalpha()}
        letter = rf"[^\W\d_{re.escape(''.join(sorted(odd)))}]"
        joined = {c for piece in known for c in re.findall(rf"(?<={letter})[^\w\s]", piece)}
        marks = re.escape("".join(c for c in string.punctuation if c in known and c not in joined))
        word = (rf"{_MARK}*+{letter}++(?=[{marks}])|" if marks else "") + f"{_MARK}*[^{_MARK}\n]+"
        self.parts = re.compile(f"{word}|{_MARK}+|\n" if apart else r"(?s).+")
        self.seen: dict[str, bytes] = {}
        self.size = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte it comes from."""
        raw, mark, rules = text.encode(), _MARK.encode() if self.rules.escape_whitespaces else b" ", self.rules
        if not raw:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not rules.remove_extra_whitespaces:
            prefix = mark * rules.add_dummy_prefix
            wide = np.where(np.frombuffer(raw, np.uint8) == 32, len(mark), 1)
            source = np.repeat(np.arange(len(raw), dtype=np.int32), wide)
            return (prefix + raw.replace(b" ", mark)).decode(), np.concatenate([np.zeros(len(prefix), np.int32), source, np.array([len(raw)], np.int32)])
        out, source, at = bytearray(), [], 0
        after_space = rules.remove_extra_whitespaces
        while at < len(raw):
            found = self.map.longest(raw, at)
            if found:
                length, new = found
                places = [at] * len(new)
            else:
                length = 1
                while at + length < len(raw) and raw[at + length] & 0xC0 == 0x80:
                    length += 1
                new, places = raw[at : at + length], list(range(at, at + length))
            while after_space and new.startswith(b" "):
                new, places = new[1:], places[1:]
            if new:
                if not source and rules.add_dummy_prefix:
                    out += mark
                    source += [at] * len(mark)
                for byte, place in zip(new, places):
                    out += mark if byte == 32 else bytes([byte])
                    source += [place] * (len(mark) if byte == 32 else 1)
                after_space = rules.remove_extra_whitespaces and new.endswith(b" ")
            at += length
        end = len(raw)
        while rules.remove_extra_whitespaces and out.endswith(mark):
            end = source[-len(mark)]
            del out[-len(mark) :], source[-len(mark) :]
        return out.decode(), np.array([*source, end])

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of ``parts``, as bytes."""
        found = self.library.encode(parts, num_threads=1)
        data, at = np.fromiter(chain.from_iterable(found), np.int32).tobytes(), 0
        for part, own in zip(parts, found):
            end = at + 4 * len(own)
            self.seen[part] = data[at:end]
            self.size += 200 + len(part) + end - at  # with what the dictionary and both objects take
            at = end

    def _widths(self, parts: list[str], ids: np.ndarray) -> np.ndarray:
        """Widths in normalised bytes of the pieces ``ids`` of ``parts``."""
        if not (ids == self.unknown).any():
            return self.width[ids]
        pieces = (p for part in parts for p in self.library.encode(part, return_type="proto").pieces)
        return np.array([len(p.surface.encode()) for p in pieces], np.int32)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces and their borders in bytes of ``text``, one more than ids."""
        normal, source = self.normalise(text or "")
        parts = self.parts.findall(normal)
        if self.size > self.most:
            self.seen.clear()
            self.size = 0
        if new := [part for part in set(parts) if part not in self.seen]:
            self._learn(new)
        ids = np.frombuffer(b"".join(map(self.seen.__getitem__, parts)), np.int32)
        for part in new:
            if len(part) > self.longest:
                self.size -= 200 + len(part) + len(self.seen.pop(part))
        width = self._widths(parts, ids)
        return ids, source[np.concatenate([[0], np.cumsum(width)]).astype(np.int64)].astype(np.int32)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str | None = None) -> bytes:
    """Content of a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, rows: int = 256) -> DataFrame:
    """``docs`` with ``ids``, the pieces of ``text``, and ``borders``, their places in it.

    Piece i covers bytes ``borders[i]`` to ``borders[i + 1]`` of the text in UTF-8. Ids are
    those of the library, without begin and end ids. Null and empty texts have no ids and the
    one border 0. Other columns stay; columns named ``ids`` or ``borders`` are replaced.
    """
    docs = docs.drop("ids", "borders")
    added = [StructField(name, ArrayType(IntegerType())) for name in ("ids", "borders")]
    schema = StructType([*docs.schema.fields, *added])

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, borders = zip(*(encoder.encode(t) for t in part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists(ids), lists(borders)], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that the library decodes from an array of ids; null gives an empty text."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        library = _library(model)
        return pd.Series([library.decode([] if x is None else x.tolist()) for x in lists], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the text they decode to."""
    model = read_model(model_path)
    found = encode_texts(read_dataset_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )

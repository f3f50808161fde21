"""Languages of texts, word by word, with spans for texts that mix them.

Every word is scored per language by its letter triples, for the languages that its script
allows. The best path through the words, with a price on each change of language, labels
them; the text's language is the one that labels most letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_dataset_table

TRIPLES = 1 << 16
#: Code points of scripts, first and last. Letters elsewhere belong to one more group.
SCRIPTS = {
    "latin": (0x41, 0x24F), "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "armenian": (0x530, 0x58F),
    "hebrew": (0x590, 0x5FF), "arabic": (0x600, 0x77F), "devanagari": (0x900, 0x97F), "bengali": (0x980, 0x9FF),
    "tamil": (0xB80, 0xBFF), "thai": (0xE00, 0xE7F), "georgian": (0x10A0, 0x10FF), "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7A3),
}


def _script_table() -> np.ndarray:
    """Number of the script that the first two bytes of a character in UTF-8 tell."""
    table = np.full((256, 256), len(SCRIPTS), np.int64)
    table[:128] = 0
    for number, (first, last) in enumerate(SCRIPTS.values()):
        for point in range(max(first, 0x80), last + 1):
            lead = chr(point).encode()
            table[lead[0], lead[1]] = number
    return table


_SCRIPT = _script_table()
_LETTER = np.arange(256, dtype=np.int64)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0


def _parts(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together; a longer text stands alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def _letters(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of joined lower-case texts: triple codes and texts of all letter bytes, first letters
    of words among them, and the words' scripts. Other characters end a word."""
    raw = np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)
    value = _LETTER[raw]
    at = np.flatnonzero(value)
    code = ((value[at - 1] * 961 + value[at]) * 961 + value[at + 1]) % 65_521
    text = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at - 2, side="right")
    first = np.flatnonzero(value[at - 1] == 0)
    return code, text, first, _SCRIPT[raw[at[first]], raw[np.minimum(at[first] + 1, len(raw) - 1)]]


class Languages:
    """Letter triples and scripts of the learned languages."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """``counts`` has a row per name: ``TRIPLES`` triples, then words by script."""
        triples, scripts = counts[:, :TRIPLES] + 0.5, counts[:, TRIPLES:]
        self.names = names
        self.score = np.ascontiguousarray(np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32))
        share = scripts / np.maximum(1, scripts.sum(axis=1, keepdims=True))
        allowed = (share >= 0.01) | ~(share >= 0.01).any(axis=0)
        self.barred = np.where(allowed.T, 0, -1e4).astype(np.float32)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by language, lengths in bytes and texts of all words."""
        out = []
        for a, b in _parts(texts):
            code, text, first, script = _letters(texts[a:b])
            if len(first):
                score = np.add.reduceat(self.score[code], first, axis=0) + self.barred[script]
                out.append((score, np.diff(np.append(first, len(code))), text[first] + a))
        if not out:
            return np.zeros((0, len(self.names)), np.float32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*out))

    def label(self, score: np.ndarray, text: np.ndarray, price: float) -> np.ndarray:
        """The language of every word on its text's best path; a change costs ``price``.

        All texts go forward together, the longest first, so those that have ended drop off.
        """
        start = np.flatnonzero(np.diff(text, prepend=-1))
        size = np.diff(np.append(start, len(text)))
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        steps = int(size[0]) if len(size) else 0
        live = np.searchsorted(-size, -np.arange(steps), side="left")
        back = np.zeros(score.shape, np.uint8 if len(self.names) < 256 else np.int32)
        best = np.zeros((len(size), len(self.names)), np.float64)
        same = np.arange(len(self.names))
        for t in range(steps):
            n = live[t]
            now, at = best[:n], start[:n] + t
            top = now.argmax(axis=1)
            change = now[np.arange(n), top][:, None] - price
            moved = now < change
            back[at] = np.where(moved, top[:, None], same)
            best[:n] = np.where(moved, change, now) + score[at]
        out, state = np.zeros(len(text), np.int64), best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            n = live[t]
            at = start[:n] + t
            out[at] = state[:n]
            state[:n] = back[at, state[:n]]
        return out


def learn(texts: DataFrame) -> Languages:
    """Count letter triples and scripts of all ``text`` by ``lang``; rows with a null are left out.

    Tasks return counts, added up by Spark. The driver gets at most ``TRIPLES`` and a few
    numbers per language, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, all_texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                texts = [all_texts[i].encode() for i in np.flatnonzero(langs == lang)]
                seen = total.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS) + 1, np.int64))
                for a, b in _parts(texts):
                    code, _, _, script = _letters(texts[a:b])
                    seen[:TRIPLES] += np.bincount(code, minlength=TRIPLES)
                    seen[TRIPLES:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for lang, seen in total.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(seen[slots])], names=["lang", "slot", "n"])

    rows = texts.where("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    counted = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    table = np.zeros((len(names), TRIPLES + len(SCRIPTS) + 1))
    table[np.searchsorted(names, counted["lang"]) if names else [], counted["slot"].astype(int)] = counted["n"]
    return Languages(names, table)


def label_languages(docs: DataFrame, model: Languages, price: float = 12.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_spans`` lists the runs of words in one language, as (lang, words). ``lang_pred`` is
    the language of most letters and ``score`` its share of them. A text that is null or has
    no letter, or any text if no language was learned, is ``und`` with score 0 and no spans.
    Only ``text`` decides. Columns of these names are replaced, all others stay.
    """
    spans = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("lower").to_pylist()]
            names, found = model.names, [("und", 0.0, [])] * len(texts)
            if names:
                score, size, text = model.words(texts)
                lang = model.label(score, text, price)
                letters = np.bincount(text * len(names) + lang, size, len(texts) * len(names)).reshape(-1, len(names))
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
                runs, border = np.diff(np.append(new, len(text))).tolist(), np.searchsorted(text[new], np.arange(len(texts) + 1))
                of = [names[i] for i in lang[new]]
                best, total = letters.argmax(axis=1), letters.sum(axis=1)
                found = [
                    (names[best[i]], letters[i, best[i]] / total[i], [{"lang": of[j], "words": runs[j]} for j in range(border[i], border[i + 1])])
                    if total[i] else ("und", 0.0, [])
                    for i in range(len(texts))
                ]
            pred, share, parts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(pred, pa.string()), pa.array(share, pa.float64()), pa.array(parts, spans)],
                names=["row", "lang_pred", "score", "lang_spans"],
            )

    rest = docs.drop("lang_pred", "score", "lang_spans")
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    packed = rest.select(F.struct("*").alias("row"), lettered.alias("lower"))
    found = "lang_pred string, score double, lang_spans array<struct<lang:string,words:int>>"
    labelled = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, {found}")
    return labelled.select(*(F.col("row")[c].alias(c) for c in rest.columns), "lang_pred", "score", "lang_spans")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    ``held_out`` marks the others, chosen by a checksum of the id.
    """
    docs = read_dataset_table(spark, sf_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held).select("text", "lang"))
    return label_languages(docs.select("doc_id", "text", held.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")

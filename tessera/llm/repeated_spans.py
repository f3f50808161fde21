"""Removal of word spans that repeat anywhere in a corpus, found by compacting a De Bruijn graph.

Edges of the graph are windows of ``window`` words. Writing out each would multiply the
corpus, so windows in a row around one short k-mer, the anchor, start as one path. The anchor
is the k-mer of the window with the smallest hash, so equal windows have equal ones. Spark then

1. counts anchors, and leaves out the paths whose anchor occurs once: nothing in them repeats;
2. joins paths found twice or more with the one path that always follows them;
3. reads the sources again at the coordinates of these long spans, and of paths that differ
   although they share an anchor, and compares the words there: whole spans with each other,
   and the windows of differing paths one by one.

A window is therefore found exactly if its words start at two places or more. Counts are
written before they are joined: a join with a written table can split the rows of a passage
that a large part of all texts shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table

ANCHOR = 8
_FACTOR = 0x9E3779B97F4A7C15
_SOURCE = ("doc_id", "tie")


def _parts(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text begins and ends in them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    some = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
    begin = np.append(0, np.cumsum(some))[ends]
    coded = words.filter(pa.array(some)).dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64), begin


def _hasher(words: np.ndarray):
    """A function giving the hash of ``size`` words from ``start`` on, for arrays of both.

    It is the sum of word hashes times powers of a constant, modulo 2**64, from running sums.
    """
    powers = np.full(len(words) + 1, _FACTOR, np.uint64)
    inverse = np.full(len(words) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.append(np.uint64(0), np.cumsum(words * inverse[:-1], dtype=np.uint64))
    return lambda start, size: (sums[start + size] - sums[start]) * powers[start]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of ``width`` values from every position on stands, the first if equal."""
    place, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        near, far = place[:-step], place[step:]
        place = np.where(values[near] <= values[far], near, far)
        have += step
    return place


def paths(words: np.ndarray, begin: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Windows of each text, those in a row around one anchor taken together.

    Returns text number, first window, number of windows, anchor and hash of the words of every
    path. ``words`` are hashes, those of text i from ``begin[i]`` up to ``begin[i + 1]``.
    """
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none, none, none
    short = min(ANCHOR, window)
    digest = _hasher(words)
    hashes = digest(np.arange(len(words) - short + 1), short)
    anchor = _smallest(hashes, window - short + 1)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    at = np.flatnonzero(text[: len(anchor)] == text[window - 1 :])
    if not len(at):
        return none, none, none, none, none
    new = (np.diff(at) != 1) | (np.diff(anchor[at]) != 0)
    first = np.append(0, np.flatnonzero(new) + 1)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    return text[start], start - begin[text[start]], count, hashes[anchor[start]].view(np.int64), digest(start, count + window - 1).view(np.int64)


def _same_source(a: DataFrame, b: DataFrame, left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.tie") == F.col(f"{right}.tie"))


def _sources(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tie``, which tells rows with equal ids but other texts apart."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))


def _all_paths(docs: DataFrame, id_type: str, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            text, start, count, anchor, digest = paths(*_word_hashes(batch.column("text")), window)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in _SOURCE), *map(pa.array, (start, count, anchor, digest))],
                names=[*_SOURCE, "start", "count", "anchor", "digest"],
            )

    schema = f"doc_id {id_type}, tie long, start long, count long, anchor long, digest long"
    return keep(_sources(docs).mapInArrow(cut, schema), "word-paths")


def compact(found: DataFrame) -> DataFrame:
    """Join every path with the next one of its source where neither has another neighbour.

    ``found`` has a row per occurrence: source, ``start``, ``count`` and ``digest``, which
    names the path. A link holds if the first path is always followed by the second and the
    second always follows the first, so no occurrence enters or leaves a joined path midway.
    """
    along = Window.partitionBy(*_SOURCE).orderBy("start")
    after, before = F.lead("start").over(along), (F.lag("start").over(along) + F.lag("count").over(along))
    linked = keep(
        found.withColumn("next", F.when(after == F.col("start") + F.col("count"), F.lead("digest").over(along)))
        .withColumn("last", F.when(before == F.col("start"), F.lag("digest").over(along))),
        "path-links",
    )

    def only(side: str) -> Column:
        return F.when((F.count(side) == F.count("*")) & (F.min(side) == F.max(side)), F.min(side)).alias(side)

    ways = linked.groupBy("digest").agg(only("next"), only("last"))
    follows = (
        ways.alias("a").join(ways.alias("b"), (F.col("a.next") == F.col("b.digest")) & (F.col("b.last") == F.col("a.digest")))
        .select("b.digest", F.lit(0).alias("head"))
    )
    numbered = linked.join(follows, "digest", "left").withColumn(
        "path", F.sum(F.coalesce("head", F.lit(1))).over(along.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*_SOURCE, "path").agg(F.min("start").alias("start"), F.sum("count").alias("count")).drop("path")


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows start whose words also start anywhere else.

    One row per span: ``doc_id``; ``tie``, the hash of the text; ``start``, the first such
    window's first word; ``count``, how many windows in a row. Spans of a text may touch.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    every = _all_paths(docs, id_type, window)
    anchors = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("forks"))
    shared = keep(every.join(keep(anchors.where("n > 1").drop("n"), "shared-anchors"), "anchor"), "shared-paths")
    place = F.struct(*_SOURCE, "start", "count")
    kinds = keep(
        shared.groupBy("anchor", "digest", "forks").agg(F.count("*").alias("n"), F.min(place).alias("place")), "path-kinds"
    )
    found = shared.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
    visits = compact(found.select(*_SOURCE, "start", "count", "digest")).withColumn("each", F.lit(False)).unionByName(
        kinds.where("forks").select("place.*", F.lit(True).alias("each"))
    )
    lists = visits.groupBy(*_SOURCE).agg(F.collect_set(F.struct("start", "count", "each")).alias("visits"))
    source = _sources(docs)
    there = source.alias("d").join(lists.alias("v"), _same_source(source, lists, "d", "v")).select("d.*", "visits")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows, starts, counts, digests = [], [], [], []
            for i, (text, own) in enumerate(zip(batch.column("text").to_pylist(), batch.column("visits").to_pylist())):
                words = text.encode().split()
                for v in own:
                    size = 1 if v["each"] else v["count"]
                    for at in range(v["start"], v["start"] + v["count"], size):
                        rows.append(i)
                        starts.append(at)
                        counts.append(size)
                        digests.append(xxhash.xxh3_128_digest(b" ".join(words[at : at + size + window - 1])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in _SOURCE),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
                names=[*_SOURCE, "start", "count", "words"],
            )

    seen = keep(there.mapInArrow(read, f"doc_id {id_type}, tie long, start long, count long, words binary"), "span-words")
    twice = keep(seen.groupBy("words").count().where("count > 1").select("words"), "repeated-words")
    return seen.join(twice, "words").drop("words")


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without the words covered by windows that also start anywhere else.

    Added are ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space;
    columns of these names are replaced. ``docs`` needs ``doc_id`` and ``text``. Every row stays, whatever is
    left of it: null, blank and short texts lose nothing, and rows that occur twice lose all
    their windows. Windows are judged on the input, so no copy of a passage stays.
    """
    spans = repeated_spans(docs, window)
    lists = spans.groupBy(*_SOURCE).agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    # The text travels once, beside the other columns.
    others = F.struct(*(F.lit(None).alias(c) if c == "text" else F.col(c) for c in docs.columns))
    source = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"), others.alias("row"))
    joined = source.alias("d").join(lists.alias("s"), _same_source(source, lists, "d", "s"), "left").select("d.row", "d.text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            total, removed, kept = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                total.append(len(words))
                if own:
                    edge = np.zeros(len(words) + 1, np.int64)
                    start = np.array([s["start"] for s in own])
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + [s["count"] + window - 1 for s in own], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["row", "text", "n_words", "n_removed", "kept"],
            )

    new = ("n_words", "n_removed", "kept")
    schema = f"row {source.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long, kept string"
    value = lambda c: F.col("text") if c == "text" else F.col("row")[c].alias(c)
    return joined.mapInArrow(cut, schema).select(*(value(c) for c in docs.columns if c not in new), *new)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, those removed as repeated, and a digest of the rest."""
    docs = read_dataset_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

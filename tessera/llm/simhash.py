"""Near-duplicate documents by SimHash fingerprints, compared in vertical bit planes.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in
few bits agree on some blocks of bits, so each distinct fingerprint goes into one bucket per
choice of blocks. In a bucket the fingerprints lie as bit planes, 64 lanes to a machine word;
carry-save counters add up the differing bits of 64 pairs at a time, and words whose lanes
have all passed the radius are abandoned. Buckets above a bound, as large groups of near
copies make them, are linked through the words one bit away instead: work in proportion to
their size, and no link missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table

BITS = 64
_FULL = np.uint64(2**64 - 1)


def text_fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of one text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without white space in the text with A-Z lower-cased; a shingle is
    ``width`` words joined by single spaces (fewer words: all of them), hashed with XXH64.
    A text without words, or null, has fingerprint 0. Repeated shingles count each time.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - width + 1)
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = np.fromiter(map(len, tokens), np.int64, len(tokens)).cumsum() + np.arange(len(tokens))
    starts, stops = [0, *(ends[: n - 1] + 1).tolist()], ends[len(tokens) - n :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory that the bits of a long text take
        spans = zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """``text_fingerprint`` of a column, as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, width) for t in texts], dtype="int64")

    return simhash(text)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b`` in ``root``, where each element points to a smaller one."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def bucket_roots(buckets: np.ndarray, prints: np.ndarray, radius: int, step: int = 1 << 16) -> np.ndarray:
    """For each row the first row of its bucket that it reaches by steps of ``radius`` bits.

    ``buckets`` is sorted. Rows are lanes of 64-bit words, one plane per fingerprint bit. A
    row is compared with every word that holds later rows of its bucket, ``step`` words at a
    time. The counters start so high that the carry out of them says "over the radius".
    """
    n = len(prints)
    root = np.arange(n)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))), axis=0, bitorder="little")
    planes = np.ascontiguousarray(packed.T).view("<u8")
    end = np.searchsorted(buckets, buckets, side="right")
    rows = np.flatnonzero(np.arange(n) + 1 < end)
    first = (rows + 1) // 64
    spans = (end[rows] - 1) // 64 - first + 1
    upto = np.cumsum(spans)
    digits = max(1, radius.bit_length())
    for at in range(0, int(upto[-1]) if len(upto) else 0, step):
        task = np.arange(at, min(at + step, int(upto[-1])))
        slot = np.searchsorted(upto, task, side="right")
        row, word = rows[slot], first[slot] + task - (upto[slot] - spans[slot])
        low = np.maximum(row + 1 - 64 * word, 0).astype(np.uint64)
        high = np.maximum(64 * (word + 1) - end[row], 0).astype(np.uint64)
        over = ~((_FULL << low) & (_FULL >> high))
        begin = 2**digits - 1 - radius
        count = [np.full(len(task), _FULL if begin >> d & 1 else 0, np.uint64) for d in range(digits)]
        own = prints[row].astype(np.uint64)
        for bit in range(BITS):
            carry = planes[bit][word] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            over |= carry
            if bit % 8 == 7:
                live = over != _FULL
                if not live.all():
                    row, word, own, over = row[live], word[live], own[live], over[live]
                    count = [c[live] for c in count]
        near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        found, lane = np.nonzero(near)
        _merge(root, row[found], word[found] * 64 + lane)
    return root


def _bucket_keys(radius: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` bits agree on one at least.

    The bits are cut into ``radius + 2`` blocks and two of them chosen each time: of so many
    blocks, ``radius`` differing bits leave two alike.
    """
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def fingerprint_links(prints: DataFrame, radius: int, most: int = 8192) -> DataFrame:
    """(``node``, ``other``) links that join all distinct fingerprints within ``radius`` bits.

    The links connect the same components as all such pairs would, without listing the pairs.
    ``prints`` has the distinct ``fingerprint`` values. Buckets of up to ``most`` are compared
    by bit planes; the members of larger ones are linked through every word within half the
    radius, which finds the same links exactly.
    """
    masks = _bucket_keys(radius)
    dealt = prints.select(
        "fingerprint",
        F.explode(
            F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
        ).alias("bucket"),
    )
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = keep(dealt.join(sizes, "bucket"), "simhash-buckets")
    small, large = shared.where(F.col("size") <= most), shared.where(F.col("size") > most)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket", ignore_index=True)
        values = pdf["fingerprint"].to_numpy()
        root = bucket_roots(pdf["bucket"].to_numpy(), values, radius)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"node": values[linked], "other": values[root[linked]]})

    slots = max(1, small.count() // 100_000)
    near = (
        small.withColumn("slot", F.pmod(F.xxhash64("bucket"), F.lit(slots)))
        .groupBy("slot")
        .applyInPandas(lambda pdf: compare(pdf), "node long, other long")
    )
    return near.unionByName(_links_by_neighbour(large.select("fingerprint").distinct(), radius))


def _links_by_neighbour(prints: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints that share a word within half of ``radius`` bits of both.

    Two fingerprints at an even distance up to ``radius`` have such a word between them, and
    all around one word lie within ``radius`` of each other. An odd radius adds the words one
    bit further on one side, told apart by the number of flips.
    """
    half, odd = divmod(radius, 2)
    flips = [sum(1 << b for b in c) for k in range(half + 1) for c in combinations(range(BITS), k)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    around = prints.select(
        "fingerprint",
        F.explode(F.transform(F.lit([signed(m) for m in flips]), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("word"),
    )
    centres = around.groupBy("word").agg(F.min("fingerprint").alias("other"), F.count("*").alias("size"))
    links = around.join(centres.where("size > 1"), "word").select(F.col("fingerprint").alias("node"), "other")
    if odd:
        one = F.transform(F.lit([signed(1 << b) for b in range(BITS)]), lambda m: m.bitwiseXOR(F.col("word")))
        step = around.select(F.col("fingerprint").alias("node"), F.explode(one).alias("word"))
        links = links.unionByName(step.join(centres, "word").select("node", "other"))
    return links.where("node != other").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached from the document by
    steps of at most ``radius`` differing bits, itself included. Null and blank texts have
    fingerprint 0 and are linked like others. Repeated rows each give a row; a component
    whose ids are all null has a null id. Other columns are dropped.
    """
    marked = keep(
        docs.select(
            "doc_id",
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            fingerprints(F.col("text"), width).alias("fingerprint"),
        ),
        "fingerprints",
    )
    prints = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    members = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(members.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were.

    The one with the smallest ``doc_id`` stays; of rows that repeat it, one.
    """
    groups = near_duplicates(docs, width, radius)
    group = [F.coalesce("component_id", "fingerprint").alias("group"), F.col("component_id").isNull().alias("unnamed")]
    distinct = groups.groupBy(*group, "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash", "rows")
    first = distinct.groupBy("group", "unnamed").agg(F.min(order).alias("first"))
    kept = keep(
        first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), "first.rows"), "kept-documents"
    )
    hashed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Only rows that occur several times need their texts grouped.
    single = hashed.join(kept.where(F.col("rows") == 1), same, "left_semi")
    repeated = hashed.join(kept.where(F.col("rows") > 1), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return single.unionByName(repeated).select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the dataset."""
    groups = near_duplicates(read_dataset_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

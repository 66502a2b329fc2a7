"""N-gram Jaccard join with signature trees.

Texts become sets of hashed word shingles.  Equal sets collapse to one.  Each
remaining set is cut by hash range into so many parts that two similar sets
must agree in some; each set leaves out as many of its most frequent parts as it
can spare.  Sets that agree in a part form a cluster, and no similar pair spans
two clusters.

Within a cluster, a signature tree finds the links.  A node holds the OR of its
sets' token bitmaps and the range of their sizes.  The tree is traversed
against itself; a pair of nodes is dropped when the largest overlap that
bitmaps and sizes allow is too small, or when all its sets are connected
already.  What remains is verified on the sets.  Large clusters are dealt out in
tiles, one task for each pair of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.common import SMALL_BLOCK_BYTES, batch_slices, distinct, hashed_words, mix, read_table, written
from sectorflow.llm.components import connected_components

WORDS = 3
PERCENT = 90
BITMAP_WORDS = 32  # of 64 bits
LEAF = 32
FAN_OUT = 8
TILE_SHINGLES = 6_000_000
LEAST_PARTS = 64  # so many that short texts hardly ever fall into too few
CLASS_BITS = 9
SIGNATURES = "array<struct<size_class: int, spare: int, hashes: array<long>>>"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    hashes, first = hashed_words(texts)
    odd = [np.uint64(x) for x in range(3, 3 + 2 * words, 2)]
    joined = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        joined = mix(joined * odd[k] + hashes[k:k + len(joined)])
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        if stop - start >= words:
            yield distinct(joined[start:stop - words + 1])
        elif stop > start:
            whole = np.zeros(1, np.uint64)
            for k in range(start, stop):
                whole = mix(whole * odd[k - start] + hashes[k:k + 1])
            yield whole + np.uint64(stop - start)
        else:
            yield hashes[:0]


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> np.ndarray:
    """Smallest sizes of the classes; similar sets lie in the same class or in neighbours, most in the same."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100**2 // percent**2 + 1)
    return np.array(bounds)


def part_signatures(shingles: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """Hashes of a set's parts, as (size class, spare, hashes); a similar set has more than ``spare`` of them too.

    A set of n shingles and one of similarity p differ in at most n (1 - p) / p
    shingles, and all parts beyond that number agree.  The number of parts
    depends on the size class; a set is cut for its own class, and for the next
    one if similar sets reach it.  A hash ends with its class.
    """
    bounds, out = _size_classes(percent), []
    own, last = (int(np.searchsorted(bounds, n, "right")) - 1 for n in (len(shingles), len(shingles) * 100 // percent))
    differ = len(shingles) * (100 - percent) // percent
    for group in range(own, last + 1):
        parts = max(LEAST_PARTS, int(bounds[group + 1]) * (100 - percent) * 5 // (percent * 4))
        part = (((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.zeros(parts, np.uint64)
        sums[part[starts]] = np.add.reduceat(shingles, starts)
        # Where differences may reach all parts that hold shingles, the empty ones count too, and none is spare.
        used = part[starts] if len(starts) > differ else np.arange(parts)
        hashes = mix(mix(used.astype(np.uint64)) + sums[used]) << np.uint64(CLASS_BITS) | np.uint64(group)
        out.append((group, max(len(starts) - differ - 1, 0), hashes.view(np.int64)))
    return out


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", SMALL_BLOCK_BYTES):
            sets = list(shingle_sets(batch.column("text"), words))
            cuts = [part_signatures(s, percent) if len(s) else [] for s in sets]
            flat = [cut for found in cuts for cut in found]
            hashes = np.concatenate([np.zeros(0, np.int64), *[h for _, _, h in flat]])
            keys = np.array([(s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            signatures = pa.StructArray.from_arrays([
                pa.array([c for c, _, _ in flat], pa.int32()), pa.array([n for _, n, _ in flat], pa.int32()),
                pa.ListArray.from_arrays(np.cumsum([0, *[len(h) for _, _, h in flat]]).astype(np.int32), pa.array(hashes))],
                ["size_class", "spare", "hashes"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key_a": keys[:, 0], "key_b": keys[:, 1],
                "signatures": pa.ListArray.from_arrays(np.cumsum([0, *map(len, cuts)]).astype(np.int32), signatures)})
    return describe


class SignatureTree:
    """Links among sets: a tree over them, traversed against itself."""

    def __init__(self, sets: list[np.ndarray], tiles: np.ndarray, percent: int) -> None:
        self.sets, self.tiles, self.percent = sets, tiles, percent
        self.crossing = len(set(tiles.tolist())) > 1  # then only pairs from both tiles count
        n = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        self.bits = np.zeros((n, BITMAP_WORDS), np.uint64)
        for i, s in enumerate(sets):
            marks = np.zeros(BITMAP_WORDS * 64, np.uint8)
            marks[(s & np.uint64(BITMAP_WORDS * 64 - 1)).astype(np.int64)] = 1
            self.bits[i] = np.packbits(marks).view(np.uint64)
        # Shingles beyond one per bit: so many more than common bits can two sets share.
        self.spare = self.sizes - np.bitwise_count(self.bits).sum(1)
        self.root = list(range(n))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def node(self, start: int, stop: int) -> dict:
        """Tree over the sets from ``start`` to ``stop``, which stand in order of size."""
        step = max(LEAF, -(-(stop - start) // FAN_OUT))
        children = [self.node(i, min(i + step, stop)) for i in range(start, stop, step)] if stop - start > LEAF else []
        return {"start": start, "stop": stop, "children": children, "one": stop - start == 1,
                "bits": np.bitwise_or.reduce(self.bits[start:stop]), "spare": self.spare[start:stop].max(),
                "least": self.sizes[start:stop].min(), "most": self.sizes[start:stop].max()}

    def links(self) -> list[int]:
        """For each set, the index of a set that stands for all connected with it."""
        top = self.node(0, len(self.sets))
        self.visit(top, top)
        return [self.find(i) for i in range(len(self.sets))]

    def connected(self, node: dict) -> bool:
        if not node["one"]:
            root = self.find(node["start"])
            node["one"] = all(self.find(i) == root for i in range(node["start"], node["stop"]))
        return node["one"]

    def visit(self, a: dict, b: dict) -> None:
        if a is not b:
            overlap = min(a["most"], b["most"], np.bitwise_count(a["bits"] & b["bits"]).sum() + min(a["spare"], b["spare"]))
            if ((100 + self.percent) * overlap < self.percent * (a["least"] + b["least"])
                    or 100 * a["most"] < self.percent * b["least"] or 100 * b["most"] < self.percent * a["least"]):
                return
        if a["one"] and b["one"] and self.find(a["start"]) == self.find(b["start"]):
            return
        if not a["children"] and not b["children"]:
            self.compare(a, b)
        elif a is b:
            for i, child in enumerate(a["children"]):
                self.visit(child, child)
            for i, child in enumerate(a["children"]):
                for other in a["children"][i + 1:]:
                    self.visit(child, other)
        else:
            for child in a["children"] or [a]:
                for other in b["children"] or [b]:
                    self.visit(child, other)
        self.connected(a), self.connected(b)

    def compare(self, a: dict, b: dict) -> None:
        """Verify the pairs of two leaves that bitmaps and sizes allow."""
        x, y = np.arange(a["start"], a["stop"]), np.arange(b["start"], b["stop"])
        common = np.bitwise_count(self.bits[x][:, None] & self.bits[y][None]).sum(2) + np.minimum(self.spare[x][:, None], self.spare[y])
        small, large = np.minimum(self.sizes[x][:, None], self.sizes[y]), np.maximum(self.sizes[x][:, None], self.sizes[y])
        maybe = ((100 + self.percent) * np.minimum(common, small) >= self.percent * (small + large)) & (x[:, None] < y)
        if self.crossing:
            maybe &= self.tiles[x][:, None] != self.tiles[y]
        for i, j in zip(*(k.tolist() for k in np.nonzero(maybe))):
            i, j = int(x[i]), int(y[j])
            first, second = self.find(i), self.find(j)
            if first != second:
                s, t = sorted((self.sets[i], self.sets[j]), key=len)
                at = np.minimum(np.searchsorted(t, s), len(t) - 1)
                shared = int((t[at] == s).sum())
                if 100 * shared >= self.percent * (len(s) + len(t) - shared):
                    self.root[max(first, second)] = min(first, second)


def _join_tiles(words: int, percent: int):
    """Links in groups that arrive in order; a group holds the sets of one tile or of two."""

    def found(ids: list[int], sets: list[np.ndarray], tiles: list[int]) -> tuple[list[int], list[int]]:
        order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
        roots = SignatureTree([sets[i] for i in order], np.array(tiles)[order], percent).links()
        pairs = [(ids[order[i]], ids[order[r]]) for i, r in enumerate(roots) if i != r]
        return [a for a, _ in pairs], [b for _, b in pairs]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, ([], [], [])
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "first", "second")))
            rows = zip(keys, batch.column("doc_id").to_pylist(), batch.column("shingles").to_pylist(), batch.column("tile").to_pylist())
            a, b = [], []
            for key, doc_id, shingles, tile in rows:
                if key != group:
                    if len(held[0]) > 1:
                        more = found(*held)
                        a += more[0]
                        b += more[1]
                    group, held = key, ([], [], [])
                for column, value in zip(held, (doc_id, np.frombuffer(shingles, np.uint64), tile)):
                    column.append(value)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
        if len(held[0]) > 1:
            a, b = found(*held)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return join


def _shingles(words: int):
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())
    return F.arrow_udf(shingles, "binary")


def _neighbours(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets, found by equal parts.

    Similar sets agree in more parts than either can spare, so each set leaves
    out its spare number of parts, the most frequent first.  The rarest part that
    both have stays, and passages that many texts share don't connect them.
    """
    cuts = sets.select("doc_id", F.explode("signatures").alias("s"))
    parts = cuts.select("doc_id", F.explode("s.hashes").alias("signature"))
    shared = parts.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    size_class = F.col("signature").bitwiseAND((1 << CLASS_BITS) - 1).cast("int").alias("size_class")
    place = F.row_number().over(Window.partitionBy("doc_id", "size_class").orderBy(F.desc("n"), "signature"))
    placed = parts.join(shared, "signature").select("doc_id", "signature", "n", size_class).withColumn("place", place)
    kept = written(placed.join(cuts.select("doc_id", "s.size_class", "s.spare"), ["doc_id", "size_class"])
                   .where("place > spare").select("doc_id", "signature"))
    leads = kept.groupBy("signature").agg(F.min("doc_id").alias("lead"))
    return kept.join(leads, "signature").where("doc_id <> lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Groups of documents whose shingle sets are similar: doc_id, n_shingles, component_id.

    ``documents`` has doc_id (unique, not null) and text; other columns are
    ignored.  Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z in lower case) is at least ``percent`` / 100.
    component_id is the smallest doc_id reachable by links.  A text of fewer
    words is one shingle; null texts and texts without words link with nothing.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = written(texts.mapInArrow(_describe(words, percent), f"doc_id long, n_shingles long, key_a long, key_b long, signatures {SIGNATURES}"))
    keys = ["n_shingles", "key_a", "key_b"]
    filled = sets.where("n_shingles > 0")
    equal = filled.groupBy(*keys).agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n")).where("n > 1")
    same = written(filled.select("doc_id", *keys).join(equal, keys).where("doc_id <> set_id").select("doc_id", "set_id"))
    near = _neighbours(filled.join(same, "doc_id", "left_anti"))
    clusters = written(connected_components(near).withColumnsRenamed({"id": "doc_id", "component_id": "cluster"})
                       .join(sets.select("doc_id", "n_shingles"), "doc_id"))
    tiles = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / tile_shingles).cast("int").alias("tiles"))
    tile, other = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    members = written(clusters.join(tiles, "cluster").select("doc_id", "cluster", "tiles", tile.alias("tile")))
    group = ["cluster", "first", "second"]
    links = (texts.join(members, "doc_id").withColumn("shingles", _shingles(words)("text"))
             .select("doc_id", "cluster", "tile", "shingles", other.alias("other"))
             .select("doc_id", "cluster", "tile", "shingles", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
             .repartition(*group).sortWithinPartitions(*group).mapInArrow(_join_tiles(words, percent), "a long, b long"))
    linked = connected_components(links.union(same))
    return sets.select("doc_id", "n_shingles").join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: sets of three-word shingles that agree by 90 %."""
    return similar_documents(read_table(spark, root, "documents"), WORDS, PERCENT)

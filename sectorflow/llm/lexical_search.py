"""Ranked lexical search with the roles reversed: the queries are indexed and the documents are looked up.

The items' terms form a small inverted index that every task gets.  One pass over
the texts leaves each document's number of terms and its counts of the items'
terms, from which Spark sums the corpus statistics.  A second pass streams these
counts through the index and keeps, per item, a heap of the best documents so
far; the heaps of all tasks are merged at the end.  Item sets of any size work:
items are dealt into blocks of bounded size, and each block takes its own passes.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices, read_table, written

TOP = 20
BLOCK_BYTES = 4 << 20  # item text that one broadcast index covers
MATCHES = 1 << 21  # matches of document terms with item terms scored at once
READ_BYTES = 1 << 20  # text split into terms at once

# ASCII letters, digits and all bytes of non-ASCII characters belong to terms; the rest parts them.
PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, A-Z in lower case, some at a time."""
    start = 0
    while start < len(text):
        part = text[start:start + READ_BYTES].translate(PARTING)
        if start + READ_BYTES < len(text):
            last = part.rfind(b" ")
            if last < 0:  # a term longer than the block
                part = text[start:].translate(PARTING)
                last = part.find(b" ")
            part = part[:last + 1] if last >= 0 else part
        start += len(part)
        yield part.lower().split()


def _item_terms(items: DataFrame, blocks: int) -> DataFrame:
    """Each item's terms with their counts, and the item's block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text"):
            rows = [(item, term, n) for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist())
                    for term, n in Counter(t for some in terms(text) for t in some).items()]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("item_id", "term", "times"), map(list, zip(*rows)))))

    texts = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"item_id {kind}, term binary, times long")
            .groupBy("item_id", "term").agg(F.sum("times").alias("times"))
            .withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))))


def _document_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document that has any, and its counts of the terms in ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batch_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                n, found = 0, Counter()
                for some in terms(text):
                    n += len(some)
                    found.update(map(number, some))
                found.pop(None, None)
                if n:
                    rows.append((doc_id, n, list(found), list(found.values())))
            if rows:
                ids, sizes, numbers, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field("doc_id").type), pa.array(sizes, pa.int64()),
                     pa.array(numbers, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "times"])

    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<long>")


class Postings:
    """The items of each term with the weight a document's use of the term adds to them."""

    def __init__(self, rows: Iterable[tuple], weights: dict[int, int]) -> None:
        """``rows`` are (item, term number, times in the item); ``weights`` are by term number."""
        rows = sorted(((term, item, times * weights[term]) for item, term, times in rows if weights.get(term)))
        self.items = sorted({item for _, item, _ in rows})
        place = {item: i for i, item in enumerate(self.items)}
        self.terms = np.array([term for term, _, _ in rows], np.int64)
        self.places = np.array([place[item] for _, item, _ in rows], np.int64)
        self.factors = np.array([factor for _, _, factor in rows], np.int64)

    def scores(self, document: np.ndarray, term: np.ndarray, value: np.ndarray, documents: int) -> np.ndarray:
        """Score of each document (row) for each item (column), from one entry per document and term."""
        first, last = np.searchsorted(self.terms, term, "left"), np.searchsorted(self.terms, term, "right")
        many = last - first
        entry = np.repeat(np.arange(len(term)), many)
        posting = np.arange(len(entry)) - np.repeat(np.cumsum(many) - many, many) + first[entry]
        cells = document[entry] * len(self.items) + self.places[posting]
        # Sums stay far below 2**53, so adding them up as doubles is exact.
        sums = np.bincount(cells, value[entry] * self.factors[posting], documents * len(self.items))
        return sums.astype(np.int64).reshape(documents, len(self.items))


class BestDocuments:
    """A bounded heap per item: its highest scores, equal ones by ascending doc_id."""

    def __init__(self, items: int, top: int) -> None:
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # lowest score that can still enter
        self.top = top

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= self.least))):
            heap, entry = self.heaps[item], (int(scores[row, item]), -int(doc_ids[row]))
            if len(heap) < self.top:
                heappush(heap, entry)
            elif entry > heap[0]:
                heappushpop(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]


def _best_per_task(counts: DataFrame, postings: Postings, texts: int, total: int, top: int, item_type: str) -> DataFrame:
    """Each task's ``top`` documents for each item."""
    shared = counts.sparkSession.sparkContext.broadcast(postings)
    most = max(1, MATCHES // max(1, len(postings.terms)))  # a document matches each posting once at most

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        best = BestDocuments(len(index.items), top)
        for batch in batches:
            for part in (batch.slice(at, most) for at in range(0, len(batch), most)):
                length = [75 + 25 * n * texts // total for n in part.column("n").to_pylist()]
                lists = part.column("terms")
                document = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
                times = part.column("times").flatten().to_numpy()
                value = 1_000_000_000 * times // (1000 * times + 12 * np.array(length, np.int64)[document])
                best.add(part.column("doc_id").to_numpy(), index.scores(document, lists.flatten().to_numpy(), value, len(part)))
        rows = [(item, -doc, score) for item, heap in zip(index.items, best.heaps) for score, doc in heap]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("item_id", "doc_id", "score"), map(list, zip(*rows)))))

    return counts.mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def term_weight(texts: int, holding: int) -> int:
    """Thousandfold inverse document frequency of a term that ``holding`` of the ``texts`` hold, rounded down."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))


def search_documents(items: DataFrame, documents: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for each item by term weight, term frequency and document length.

    ``items`` has item_id and text, ``documents`` has an integer doc_id and text; other columns are ignored.
    Texts of rows that repeat an item_id count as one item.  Repeated documents are ranked one by one.  Rows
    without id or text, and texts without terms, are neither found nor counted.  Returns item_id, rank (from 1),
    doc_id and score (above 0), equal scores by ascending doc_id; items that no document matches have no rows.
    """
    spark = documents.sparkSession
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    wanted = written(_item_terms(items, blocks))
    item_type = items.schema["item_id"].dataType.simpleString()
    merged = None
    for block in range(blocks):
        # The terms of about block_bytes of text, however many items there are.
        rows = [(r.item_id, bytes(r.term), r.times) for r in wanted.where(F.col("block") == block).toLocalIterator()]
        vocabulary = {term: i for i, term in enumerate(sorted({term for _, term, _ in rows}))}
        counts = written(_document_counts(documents, vocabulary))
        texts, total = counts.agg(F.count("*"), F.sum("n")).first()
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
        weights = {r["term"]: term_weight(texts, r["count"]) for r in holding.collect()}  # at most one per item term
        postings = Postings([(item, vocabulary[term], times) for item, term, times in rows], weights)
        best = _best_per_task(counts, postings, texts, total, top, item_type)
        merged = best if merged is None else merged.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that agree best with each benchmark item, to find leaked test passages."""
    return search_documents(read_table(spark, root, "benchmark"), read_table(spark, root, "documents"))

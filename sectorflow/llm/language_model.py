"""Scoring texts with a hashed maximum-entropy language model.

Frequent words belong to classes of words with like neighbours; all rarer words,
and words never seen, form one class more.  The probability of a word is that of
its class after the words before it, times the word's share of its class: for a
frequent word its share after the class of the word before, for a rare one its
share overall.  The class comes from a softmax over hashed features of the
context: each of the three previous words by itself (with gaps), rare ones too,
and the pair right before.  The softmax's weights are trained by synchronous
gradient steps, each summed over all training texts.  Word counts cover the whole
training corpus; those of rare words, whose number has no bound, stay in a table
and are joined, never sent around whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices, cut_lineage, fold, hashed_words, read_table

END = np.uint64(0x5EED0FD0C5)  # stands for the end of a text among the word hashes
FREQUENT = 60_000  # most words that have a class of their own kind, sent to all tasks
LEAST_COUNT = 3  # rarer words are never frequent ones
CLASSES = 32  # the first is that of rare and unknown words
PROFILE = 32  # most frequent words that describe a word's neighbourhood
STEPS = 2
RATE = 0.4
CHUNK = 1 << 15  # tokens handled at once
FILL = 3000  # weight of a word's general share in its class, in places seen
SMOOTH = 0.1  # added to counts in the base score


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes, merged until a million differ."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})

    for batch in batch_slices(batches, "text", 1 << 22):
        more = np.concatenate([hashed_words(batch.column("text"))[0], np.full(batch.num_rows, END)])
        values, weights = np.concatenate([words, more]), np.concatenate([counts, np.ones(len(more), np.int64)])
        order = np.argsort(values)
        values = values[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        words, counts = values[starts], np.add.reduceat(weights[order], starts)
        if len(words) > 1_000_000:
            yield rows()
            words, counts = words[:0], counts[:0]
    yield rows()


def sum_over_tasks(df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Element-wise sum of the array of ``size`` numbers that ``compute`` makes of each task's rows."""
    block = 1 << 15

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.asarray(compute(batches), np.float32)
        for at in range(0, size, block):
            if values[at:at + block].any():
                yield pa.RecordBatch.from_pydict({"block": [at], "numbers": [values[at:at + block].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        for batch in batches:
            for key, numbers in zip(batch.column("block").to_pylist(), batch.column("numbers").to_pylist()):
                if key != at:
                    if at is not None:
                        yield pa.RecordBatch.from_pydict({"block": [at], "numbers": [total.tobytes()]})
                    at, total = key, 0.0
                total = total + np.frombuffer(numbers, np.float32).astype(np.float64)
        if at is not None:
            yield pa.RecordBatch.from_pydict({"block": [at], "numbers": [total.tobytes()]})

    out, kind = np.zeros(size), "block long, numbers binary"
    for row in df.mapInArrow(parts, kind).repartition("block").sortWithinPartitions("block").mapInArrow(add, kind).collect():
        numbers = np.frombuffer(row["numbers"])
        out[row["block"]:row["block"] + len(numbers)] = numbers
    return out


def _tokens(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Per batch: codes and identities of its texts' tokens, each text after three end marks, and the places of the texts' own tokens.

    The identity of a frequent word is its code, that of any other word its hash.
    """
    for batch in batch_slices(batches, "codes"):
        texts = [np.frombuffer(x, "<u2") for x in batch.column("codes").to_pylist()]
        lead = np.full(3, end, np.uint16)
        codes = np.concatenate([np.zeros(0, np.uint16), *(x for text in texts for x in (lead, text))]).astype(np.int64)
        words = codes.astype(np.uint64)
        words[codes == 0] = np.frombuffer(b"".join(batch.column("rare").to_pylist()), "<u8")
        own = np.ones(len(codes), bool)
        starts = np.cumsum([0, *(len(t) + 3 for t in texts)])[:-1]
        own[(starts[:, None] + np.arange(3)).ravel()] = False
        yield batch, codes, words, np.flatnonzero(own)


def _bucket_bits(tokens: int) -> int:
    """Buckets grow with the root of the corpus; at the upper end their weights take 32 MB."""
    return min(max(int(np.ceil(np.log2(4 * np.sqrt(tokens + 1)))), 14), 18)


@dataclass(frozen=True)
class ClassModel:
    """Class of each word code, log of the classes' shares, and feature weights."""

    end: int
    classes: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    def features(self, codes: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Buckets of the context features of the tokens at ``at``; in pairs, all rare words count as one."""
        one, two, three = words[at - 1], words[at - 2], words[at - 3]
        a, b, c, d, e = np.random.default_rng(5).integers(0, 2**63, 5, np.uint64) * np.uint64(2) + np.uint64(1)
        pair = codes[at - 1].astype(np.uint64) * d + codes[at - 2].astype(np.uint64) * e
        bits = len(self.weights).bit_length() - 1
        keys = np.stack([one * a, two * b, three * c, pair]) >> np.uint64(64 - bits)
        return keys.astype(np.uint16 if bits <= 16 else np.uint32)

    def class_scores(self, features: np.ndarray) -> np.ndarray:
        """Sum of each class's prior and weights; bounded steps keep its exponential in range."""
        scores = np.take(self.weights, features[0], axis=0)
        scores += self.prior
        for bucket in features[1:]:
            scores += np.take(self.weights, bucket, axis=0)
        return scores

    def observed(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Classes seen with each bucket, then how often each word code follows each class."""
        seen, after = np.zeros(self.weights.size), np.zeros((self.end + 1) * CLASSES)
        for _, codes, words, own in _tokens(batches, self.end):
            for start in range(0, len(own), CHUNK):
                at = own[start:start + CHUNK]
                truth = self.classes[codes[at]]
                for bucket in self.features(codes, words, at):
                    np.add.at(seen, bucket * np.int64(CLASSES) + truth, 1.0)
                np.add.at(after, codes[at] * CLASSES + self.classes[codes[at - 1]], 1.0)
        return np.concatenate([seen, after])

    def expected(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Classes that the model expects with each bucket."""
        sums = np.zeros(self.weights.shape)
        for _, codes, words, own in _tokens(batches, self.end):
            for start in range(0, len(own), CHUNK):
                features = self.features(codes, words, own[start:start + CHUNK])
                chances = np.exp(self.class_scores(features))
                chances /= chances @ np.ones((CLASSES, 1), np.float32)
                for bucket in features:
                    order = np.argsort(bucket, kind="stable")
                    ordered = bucket[order]
                    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                    sums[ordered[starts]] += np.add.reduceat(np.take(chances, order, axis=0), starts, axis=0)
        return sums.ravel()

    def moved(self, seen: np.ndarray, expected: np.ndarray) -> ClassModel:
        """The model after a step up the gradient, as long as the log ratio of seen to expected classes."""
        step = np.clip(np.log((seen + 1) / (expected + 1)), -4, 4)
        return replace(self, weights=(self.weights + RATE * step).astype(np.float32))


def _word_classes(profiles: np.ndarray, counts: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Cluster words by the frequent words near them; classes are numbered from 1."""
    x = np.sqrt(profiles / np.maximum(profiles.sum(1, keepdims=True), 1))
    order, k = np.argsort(-counts, kind="stable"), min(CLASSES - 1, len(counts))
    centres = x[order[:k]]
    nearest = np.zeros(len(x), int)
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([np.bincount(nearest, x[:, d] * np.sqrt(counts), k) for d in range(x.shape[1])], 1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return nearest + 1


def _encode(words: np.ndarray, end: int):
    """Texts as codes of frequent words, with the hashes of their other words in order."""
    order = np.argsort(words)
    ordered = words[order]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text"):
            hashes, first = hashed_words(batch.column("text"))
            at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
            codes = np.where(ordered[at] == hashes, order[at] + 1, 0).astype("<u2")  # 0: not frequent
            rare = codes == 0
            others, cuts = hashes[rare], np.concatenate([[0], np.cumsum(rare)])[first]
            close = np.array([end], "<u2").tobytes()
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "learn": batch.column("learn"),
                "codes": pa.array([codes[i:j].tobytes() + close for i, j in zip(first[:-1], first[1:])], pa.binary()),
                "rare": pa.array([others[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})
    return encode


def language_scores(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the texts marked ``learn``.

    ``documents`` has doc_id (repeated rows are scored each), text (null: empty) and learn (boolean);
    other columns are ignored.  A text is its words (A-Z in lower case) and one
    end mark.  Returns doc_id, n_tokens, n_known (tokens that the training texts
    hold), train_tokens, base_score (words by their smoothed counts alone) and
    score (the model).  All words unknown to the training texts count as one.
    Without training texts every token is unknown.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = cut_lineage(texts.where("learn").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # Words by the eighth of a power of two that their count reaches: a few hundred rows.
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).cast("int").alias("size")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    total, known = sum(r["tokens"] for r in sizes), sum(r["words"] for r in sizes)
    least, taken = None, 0
    for row in sizes:
        taken += row["words"]
        if taken > FREQUENT or row["least"] < LEAST_COUNT:
            break
        least = row["least"]
    chosen = counts.where(F.lit(False) if least is None else F.col("n") >= least).where(F.col("word") != int(END))
    head = chosen.orderBy(F.desc("n"), "word").toArrow()
    words, n = head.column("word").to_numpy().view(np.uint64), head.column("n").to_numpy().astype(float)
    ends = float(counts.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 0)
    end = len(words) + 1
    n = np.concatenate([[total - n.sum() - ends], n, [ends]])  # by code: rare words, frequent words, end
    coded = cut_lineage(texts.mapInArrow(_encode(words if len(words) else np.zeros(1, np.uint64), end),
                                         "row long, doc_id long, learn boolean, codes binary, rare binary"))
    train = coded.where("learn").select("codes", "rare")

    def profile(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros((end + 1) * PROFILE, np.int64)
        for _, codes, _, own in _tokens(batches, end):
            for back in (1, 2, 3):
                near = codes[own - back] - 1
                good = (near >= 0) & (near < min(PROFILE, end - 1))
                found += np.bincount(codes[own[good]] * PROFILE + near[good], minlength=len(found))
        return found

    profiles = sum_over_tasks(train, profile, (end + 1) * PROFILE).reshape(-1, PROFILE)
    classes = np.zeros(end + 1, np.int64)
    classes[1:] = _word_classes(profiles[1:], n[1:])
    size = np.bincount(classes, n, CLASSES) + 0.5
    buckets = 1 << _bucket_bits(total)
    model = ClassModel(end, classes, np.log(size / size.sum()).astype(np.float32), np.zeros((buckets, CLASSES), np.float32))
    seen, after = np.split(sum_over_tasks(train, model.observed, (buckets + end + 1) * CLASSES).reshape(-1, CLASSES), [buckets])
    # Without weights the model expects the classes' shares, so the first step needs no pass of its own.
    model = model.moved(seen, seen.sum(1, keepdims=True) * np.exp(model.prior))
    for _ in range(STEPS - 1):
        model = model.moved(seen, sum_over_tasks(train, model.expected, buckets * CLASSES).reshape(-1, CLASSES))

    # A word's share of its class: its counts after the class before it, filled up by its share in all places.
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, after)
    share = np.maximum(n, 0.5) / size[classes]
    inside = np.log10((after + FILL * share[:, None]) / (pairs[classes] + FILL))
    inside[0] = 0  # the rare words' shares come from the table
    base = np.log10(n + SMOOTH)
    base[0] = 0
    floor = float(np.log10(total + SMOOTH * (known + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, words, own in _tokens(batches, end):
            chance = np.zeros(len(own))
            for start in range(0, len(own), CHUNK):
                at = own[start:start + CHUNK]
                scores = model.class_scores(model.features(codes, words, at))
                chance[start:start + CHUNK] = scores[np.arange(len(at)), classes[codes[at]]] - np.log(np.exp(scores).sum(1))
            lengths = pc.binary_length(batch.column("codes")).to_numpy() // 2
            starts, found = np.cumsum(lengths) - lengths, codes[own]
            sums = [np.add.reduceat(x, starts) if len(starts) else np.zeros(0) for x in (
                (found > 0).astype(np.int64) * (n[found] > 0), base[found] - floor,
                chance / np.log(10) + inside[found, classes[codes[own - 1]]])]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": lengths.astype(np.int64),
                "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "rare"):
            found = batch.column("rare")
            yield pa.RecordBatch.from_pydict({
                "row": np.repeat(batch.column("row").to_numpy(), pc.binary_length(found).to_numpy() // 8),
                "word": np.frombuffer(b"".join(found.to_pylist()), "<i8")})

    frequent = coded.mapInArrow(score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    # Of the class of rare words, unknown ones get what is taken off each known one.
    off, rare_words_known = 0.5, max(known - len(words) - (ends > 0), 1)
    share = F.when(F.col("n") > 0, F.col("n") - off).otherwise(off * rare_words_known) / float(max(n[0], off * rare_words_known))
    rare = (coded.select("row", "rare").mapInArrow(rare_words, "row long, word long").join(counts, "word", "left")
            .select("row", F.coalesce("n", F.lit(0)).alias("n"))
            .groupBy("row").agg(
                F.sum((F.col("n") > 0).cast("long")).alias("more_known"),
                F.sum(F.log10(F.col("n") + SMOOTH)).alias("more_base"),
                F.sum(F.log10(share)).alias("more_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return frequent.join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from all but the held-out tenth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learn"))
    return language_scores(documents).select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

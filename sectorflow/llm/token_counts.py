"""Token counts of whole texts, to budget a corpus before anything is encoded for good.

Texts travel to the tokenizer in Arrow batches of about equal bytes and only
their lengths come back.  Where a tokenizer drops white space, each word counts
by itself: the distinct words of a batch are encoded together, and a word seen
before costs one lookup.  Other tokenizers get whole texts, long ones cut at
single spaces between letters, where no token can reach across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices, read_table

KNOWN_WORDS = 500_000  # words whose counts a Python worker remembers, about 80 MB
PART_CHARS = 1 << 16  # longer texts are cut before they are encoded
CUT = re.compile("(?<=[a-z]) (?=[a-z])")
CONTEXT_LIMIT = 2048


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file gives a text.

    No begin, end or other special token is added, nothing is padded or cut off, and names of special
    tokens inside a text are handled as the library does by default.
    """

    def __init__(self, path: str) -> None:
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            self.lengths = lambda texts: list(map(len, pieces.encode(texts, num_threads=1)))
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks run in parallel already
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.lengths = lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))
        # White space of any length and place changes nothing: the words can be counted one by one.
        self.by_word = self.lengths([" \t a \n\n a  "]) == [2 * n for n in self.lengths(["a"])]
        # The first word of a text is encoded as if a space stood before it.
        self.adds_space = path.endswith(".model")
        self.known: dict[bytes, int] = {}

    def _by_word(self, texts: list[bytes]) -> list[int]:
        words = [text.split() for text in texts]  # bytes split at the ASCII white space only
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self.lengths([word.decode() for word in new])))
        return [sum(map(self.known.__getitem__, found)) for found in words]

    def _by_part(self, text: str) -> int:
        parts, start = [], 0
        while len(text) - start > PART_CHARS and (gap := CUT.search(text, start + PART_CHARS)):
            parts.append(text[start:gap.start()])
            start = gap.end() if self.adds_space else gap.start()
        return sum(self.lengths([*parts, text[start:]]))

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text, given in UTF-8."""
        if self.by_word:
            return self._by_word(texts)
        short = [text.decode() if len(text) <= PART_CHARS else "" for text in texts]
        return [n if len(text) <= PART_CHARS else self._by_part(text.decode())
                for text, n in zip(texts, self.lengths(short))]


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker, so its words last over tasks."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``documents`` has doc_id and text; a null text counts as empty, and other columns are ignored.
    Returns one row per row, repeated ones and those without doc_id too: doc_id, n_bytes (UTF-8),
    n_tokens and over_limit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batch_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counter.count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the word-end BPE file in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Token ids of texts, with a cache of words.

Byte-level BPE never joins a word with a space that follows it, so a text's ids
are those of its words, each with the space before it.  Texts are cut into words
and put together again as Arrow arrays, and only distinct words are encoded.  New
ones are encoded together as one text, which the tokens that begin with a space
part again.  Words of letters alone are never split before BPE, so they go to the
library's model without its search for boundaries.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER_SPACE = re.compile(r"[^\S \t\n\r]")
# Text to encode at once: larger blocks repeat more of their words.
BLOCK_BYTES = 1 << 22
# Words to encode as one text; the library holds about 100 bytes for each of their tokens.
TOGETHER = 20_000
# Words above which all but those of the last block are forgotten; about 10 MB.
CACHED_WORDS = 300_000
MARKS = '.,;:!?)]}"%&$#*'  # at a word's end these are tokens of their own
SPACE = "Ġ"  # how a byte-level vocabulary writes a space
LETTERS = "^[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ӿ]+$"


class WordTokenizer:
    """A ``tokenizers`` file whose ``encode`` returns ids as little-endian unsigned integers.

    The ids are those that the library gives the whole text; names of special tokens in a text are handled as it
    does by default.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks run in parallel already
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        state = json.loads(self.tokenizer.to_str())
        steps = state["pre_tokenizer"] or {}
        self.by_word = (state["model"]["type"] == "BPE" and steps.get("type") == "ByteLevel" and steps.get("use_regex", True)
                        and not steps["add_prefix_space"] and state["normalizer"] is None)
        self.special = [token["content"] for token in state["added_tokens"]]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.kind = "H" if self.dtype.itemsize == 2 else "I"
        self.after_space = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE) for i in range(size)])
        self.forget()
        if self.by_word:
            options = {k: v for k, v in state["model"].items() if k not in ("type", "vocab", "merges") and v is not None}
            merges = [tuple(pair) for pair in state["model"]["merges"]]
            self.letters = Tokenizer(models.BPE(vocab=state["model"]["vocab"], merges=merges, cache_capacity=0, **options))
            self.letters.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
            # The character that the library writes for each byte; line ends part the words.
            sample = "".join(map(chr, range(0x800)))
            written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)[0][0]
            self.characters = np.zeros(256, "<u4")
            self.characters[np.frombuffer(sample.encode(), np.uint8)] = np.frombuffer(written.encode("utf-32-le"), "<u4")
            self.characters[ord("\n")] = ord("\n")

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, x.ids).tobytes() for x in found]

    def _together(self, words: pa.Array, letters: bool) -> pa.Array:
        """Ids of each word with a space before it, many encoded as one text."""
        if len(words) > TOGETHER:
            return pa.concat_arrays([self._together(words.slice(at, TOGETHER), letters) for at in range(0, len(words), TOGETHER)])
        if not len(words):
            return pa.array([], pa.large_binary())
        text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n " if letters else " ")[0].as_py()
        if letters:
            text = self.characters[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")
        tokenizer = self.letters if letters else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(words):
            raise ValueError("the tokens don't part the words")
        bounds = np.append(starts, len(ids)) * self.dtype.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    def _new(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words.  Marks at a word's end are tokens of their own, so what stands before is encoded once."""
        starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        cores = pc.utf8_rtrim(words, MARKS)
        marked = pc.utf8_is_alnum(pc.utf8_slice_codeunits(cores, -1))
        ends = starts[:-1] + pc.binary_length(pc.if_else(marked, cores, words)).to_numpy()
        # Each word is cut in two: the core and its marks.
        bounds = np.append(np.column_stack([starts[:-1], ends]).ravel(), starts[-1]).astype(np.int32)
        halves = pa.Array.from_buffers(pa.string(), 2 * len(words), [None, pa.py_buffer(bounds), words.buffers()[2]])
        cores, marks = (halves.take(pa.array(np.arange(k, 2 * len(words), 2))).dictionary_encode() for k in (0, 1))
        letters = pc.match_substring_regex(cores.dictionary, LETTERS)
        others = pc.invert(letters)
        ids = pa.concat_arrays([self._together(cores.dictionary.filter(letters), True), self._together(cores.dictionary.filter(others), False)])
        order = np.argsort(others.to_numpy(zero_copy_only=False), kind="stable")
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        mark_ids = pa.array(self._whole(marks.dictionary.to_pylist()), pa.large_binary())
        return pc.binary_join_element_wise(ids.take(pa.array(places)).take(cores.indices), mark_ids.take(marks.indices),
                                           pa.scalar(b"", pa.large_binary()))

    def _ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each with a space before it."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            new = words.filter(at.is_null())
            at = pc.replace_with_mask(at, at.is_null(), pa.array(np.arange(len(new), dtype=np.int32) + len(self.words)))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._new(new)])
        ids = self.ids.take(at)
        if len(self.words) > CACHED_WORDS:
            self.words, self.ids = words, ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens added, as bytes of ``dtype``."""
        simple = [self.by_word and "  " not in t and not t.endswith(" ") and not OTHER_SPACE.search(t)
                  and not any(name in t for name in self.special) for t in texts]
        split = pc.split_pattern(pa.array([t if s else "" for t, s in zip(texts, simple)], pa.string()), " ")
        words, bounds = split.flatten(), split.offsets.to_numpy()
        first = np.zeros(len(words), bool)
        first[bounds[:-1]] = True  # nothing stands before a text's first word
        starts = self._whole([w if s else t for w, t, s in zip(words.filter(first).to_pylist(), texts, simple)])
        later = words.filter(~first).dictionary_encode()
        ids = self._ids(later.dictionary).take(later.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[bounds - np.arange(len(bounds))].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [b"".join((start, data[a:b])) for start, a, b in zip(starts, ends, ends[1:])]

    def forget(self) -> None:
        """Free the words at the end of a task, so that later stages in the same Python process have the memory."""
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, so its file is read once."""
    return WordTokenizer(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

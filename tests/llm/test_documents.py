"""Corpus operations on small made-up rows, against plain Python versions."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorflow.llm import exact_dedup, jaccard_join, language_model, licenses, mixing, packing, quality, token_files
from sectorflow.llm.common import hashed_words
from sectorflow.llm.tokens import WordTokenizer, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _rows():
    """Made up for the test: random words with copies, near copies, nulls, blanks and a long text."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["ab", "Cd", "é", "fgh", "x", "yz", "qu"], k=rng.randint(1, 90))) for _ in range(60)]
    texts += [t.replace(" ", "\n\t", 3) for t in texts[:15]]
    texts += [t + " tail" for t in texts[:25]] + [None, None, "", " ", "\n", "one", "ONE", "two words", "long word " * 3000]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(make_documents, rows):
    # Extra columns whose names the operations use inside.
    return make_documents(rows).withColumns({"part": F.lit("x"), "hash": F.lit(1), "keep_id": F.lit(0)}).repartition(3)


@pytest.mark.parametrize("long_text, solo", [(4_000_000, 32), (20, 1)])
def test_exact_duplicates(documents, rows, long_text, solo):
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = exact_dedup.exact_duplicates(documents, long_text, solo).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == expected and len(got) == len(rows)


@pytest.mark.parametrize("words, percent, tile", [(3, 90, 6_000_000), (2, 80, 60)])
def test_similar_documents(documents, rows, words, percent, tile):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in rows:
        w = [x for x in SPACE.split((t or "").translate(lower)) if x]
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = jaccard_join.similar_documents(documents, words, percent, tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_agree_in_more_parts_than_spare(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), 300, 2000] * 3:
        a = rng.integers(0, 2**64, size, np.uint64)
        differ = size * (100 - percent) // percent
        fewer = rng.integers(0, size - size * percent // 100 + 1)
        more = rng.integers(0, differ + 1)
        b = np.concatenate([a[fewer:], rng.integers(0, 2**64, more, np.uint64)])
        if len(b) and 100 * (size - fewer) >= percent * (size + more):
            cuts = [{c: (spare, set(h.tolist())) for c, spare, h in jaccard_join.part_signatures(np.sort(s), percent)} for s in (a, b)]
            common = cuts[0].keys() & cuts[1].keys()
            assert common
            for c in common:
                assert len(cuts[0][c][1] & cuts[1][c][1]) > max(cuts[0][c][0], cuts[1][c][0])


def test_mix_meets_targets(make_documents):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 11 else None) for i in range(3000)] + [(9000, None, "a"), (9001, "", "z")]
    got = mixing.mix(make_documents(rows)).collect()
    assert len(got) == len(rows)
    taken, target, size = {}, {}, {}
    for r in got:
        assert r.copies * r.size <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] for s in size)


def test_words_encode_like_whole_texts():
    words, library = WordTokenizer(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = ["", "  a", "a  b", "a   b ", "a \n b\n\n c", "don't I'll 3.5 a_b", "é  b", "\n\n", "<|endoftext|> x", "é y .",
             "a b<|endoftext|>", "x \nb", "end.,;", "it's, 5%: (a) \"b\"!?", " ".join(f"w{i}, w{i}" for i in range(900))]
    whole = library.encode_batch(texts, add_special_tokens=False)
    assert library.encode("<|endoftext|> x").ids == [50256, 2124]  # the library takes the name for the token
    assert [np.frombuffer(x, words.dtype).tolist() for x in words.encode(texts)] == [x.ids for x in whole]


def test_words_of_letters_are_encoded_once_without_search_for_boundaries(monkeypatch):
    words, library, searched = WordTokenizer(default_tokenizer()), Tokenizer.from_file(default_tokenizer()), []
    encode = words._whole
    monkeypatch.setattr(words, "_whole", lambda texts: searched.extend(texts) or encode(texts))
    texts = ["x größer œuvre, жук слово. naïve! x2 y\nz " + " ".join("ab" + chr(97 + i // 26 % 26) + chr(97 + i % 26) * (i // 676 + 1)
                                                                 for i in range(30_000))] * 3
    assert [np.frombuffer(x, words.dtype).tolist() for x in words.encode(texts)] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert sorted(set(searched)) == ["", "!", ",", ".", "x"]
    words.forget()
    assert words.encode(["a b"]) == [np.array(library.encode("a b").ids, words.dtype).tobytes()]


def test_hashing_words_needs_little_memory_beside_the_hashes():
    texts = pa.array(["many words " * 200_000])
    hashed_words(texts)  # tables that are kept are built now
    tracemalloc.start()
    hashes, _ = hashed_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 400_000 and len(set(hashes.tolist())) == 2 and peak < 40_000_000


def test_variable_length_coding_round_trip():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], "<u4")
    for n in range(len(numbers) + 1):
        assert (token_files.unpack(*token_files.pack(numbers[:n]), n) == numbers[:n]).all()


def test_token_files_and_packing(spark, documents, rows, tmp_path):
    words, path = WordTokenizer(default_tokenizer()), str(tmp_path / "files")
    ids = {i: np.frombuffer(x, words.dtype).astype("<u4") for (i, _), x in zip(rows, words.encode([t or "" for _, t in rows]))}
    token_files.write_token_files(documents, path, default_tokenizer(), end_id=2)
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids[r.doc_id]) + 1, np.append(ids[r.doc_id], 2).astype("<u4").tobytes())
        start += r.n_tokens
    used, pieces = {}, 0
    for r in packing.pack_documents(documents, default_tokenizer(), end_id=0, most=64).orderBy("sequence_id", "offset").collect():
        assert r.offset == used.get(r.sequence_id, 0) and r.length + r.offset <= 64
        used[r.sequence_id] = r.offset + r.length
        pieces += 1
        assert bytes(r.ids) == np.append(ids[r.doc_id], 0)[r.start:r.start + r.length].astype("<u4").tobytes()
    assert sum(used.values()) == start
    # No piece is cut but at the sequence length, and hardly more sequences are used than the ids fill.
    assert pieces == sum(-(-(len(x) + 1) // 64) for x in ids.values()) and len(used) <= 1.03 * start / 64


def test_language_scores(documents, rows):
    got = {r.doc_id: r for r in language_model.language_scores(documents.withColumn("learn", F.col("doc_id") % 4 != 0)).collect()}
    counts: dict = {}
    tokens = {i: [x.lower() for x in SPACE.split(t or "") if x] + [None] for i, t in rows}
    for i, words in tokens.items():
        for w in words if i % 4 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_rare_words_speak_for_what_follows(make_documents):
    rows = [(i, f"the {a} day and the {b} day") for i, (a, b) in enumerate([("warm", "cold"), ("cold", "warm")] * 20)]
    rows += [(i, "zeta the") for i in (100, 101)] + [(i, "iota day") for i in (102, 103)]  # too few to be frequent
    asked = [(200, "zeta the"), (201, "iota the"), (202, "iota day"), (203, "zeta day"), (204, "zeta the"), (204, "zeta the")]
    got = language_model.language_scores(make_documents(rows + asked).withColumn("learn", F.col("doc_id") < 200)).where("doc_id >= 200").collect()
    score = {r.doc_id: r.score for r in got}
    assert score[200] > score[201] and score[202] > score[203]
    assert len(got) == 6 and {r.base_score for r in got} == {got[0].base_score}
    assert all(r.score == pytest.approx(score[200]) for r in got if r.doc_id == 204)  # repeated rows are scored each


def test_quality_rules_find_shouting(spark):
    rng = random.Random(1)
    rows = [(" ".join(w.upper() if i % 3 == 0 else w for w in rng.choices(["abc", "de", "fghi"], k=rng.randint(4, 60))), int(i % 3 > 0)) for i in range(300)]
    model = quality.fit_labelled(spark.createDataFrame(rows, "text string, label int"))
    unseen = spark.createDataFrame([("DE ABC DE FGHI ABC",), ("abc de abc fghi de",), ("",), (None,)], "text string")
    scores = [r[0] for r in unseen.select(model.score(quality.text_statistics(F.col("text")))).collect()]
    assert scores[0] < 0.5 < scores[1] and all(0 <= s <= 1 for s in scores)


def test_licence_families(make_documents):
    plain = [(i, "some plain words about nothing\nand a second line of them") for i in range(40)]
    rows = plain + [(100, "text\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0.\nmore"), (102, None), (103, "")]
    got = {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in licenses.licence_paragraphs(make_documents(rows)).collect()}
    assert got == {(100, 1, "mit", True), (101, 0, "apache", True)}


def test_common_licence_headers_are_no_background(make_documents):
    # Made up for the test: a third of the texts begin with a usual header.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n1. Source code must retain this list of conditions")
    rows = [(i, ([mit, bsd][i % 2] + "\n" if i % 3 == 0 else "") + f"some plain words about number {i}\nand a second line of them\nthe end") for i in range(120)]
    rows += [(200, "plain words\nAll rights reserved."), (201, "No part of this publication may be reproduced without prior written permission of the publisher.")]
    got = {(r.doc_id, r.paragraph): r.family for r in licenses.licence_paragraphs(make_documents(rows)).where("confirmed").collect()}
    expected = {(i, 0): ["mit", "bsd"][i % 2] for i in range(0, 120, 3)}  # the header's lines form one paragraph
    assert got == expected | {(200, 1): "reserved", (201, 0): "reserved"}


def test_wrapped_and_unlisted_licences(make_documents):
    plain = [(i, f"Some plain words about number {i}.\nThe software was discussed in public, and everyone had permission to speak.") for i in range(60)]
    notices = {  # wordings that are not among the model's own notices
        100: ("gpl", "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
                     "# the Free Software Foundation, either version 2 of the License, or\n# (at your option) any later version."),
        101: ("lgpl", "This file is free software; you can redistribute it under the terms of the GNU Lesser General Public License."),
        102: ("mozilla", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
        103: ("boost", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
        104: ("isc", "Permission to use, copy, modify, and distribute this software for any purpose\nwith or without fee is hereby granted, provided that"),
        105: ("public-domain", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related rights."),
        106: ("other", "Licensed under the Eclipse Public License, as found in the file of that name."),
        107: ("other", "This font is licensed under the SIL Open Font License."),
    }
    rows = plain + [(i, "Words.\n" + text) for i, (_, text) in notices.items()] + [(200, "Your driving license is due.\nHe paid the license fee.")]
    got = {(r.doc_id, r.paragraph): r.family for r in licenses.licence_paragraphs(make_documents(rows)).collect()}
    assert got == {(i, 1): family for i, (family, _) in notices.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert jaccard_join.similar_documents(none).isEmpty()
    assert mixing.mix(none).isEmpty()
    assert packing.pack_documents(none, default_tokenizer(), 0).isEmpty()
    assert language_model.language_scores(none.withColumn("learn", F.lit(True))).isEmpty()
    assert licenses.licence_paragraphs(none).isEmpty()

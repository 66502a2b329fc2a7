"""The whole pipeline on made-up documents with missing and repeated doc_ids."""

from __future__ import annotations

import corpus_pipeline


def test_missing_and_repeated_ids(spark, make_documents, tmp_path):
    text = lambda name: " ".join(f"{name}{k}" for k in range(12))
    rows = [(i, text(f"w{i}x")) for i in range(20)]
    rows += [(None, text("lost")), (None, text("lost")), (None, text("other")), (None, text("w3x"))]  # no doc_id
    rows += [(4, text("w4x"))] * 3 + [(5, text("w6x")), (7, text("second"))]  # repeated, with equal and with other texts
    docs = make_documents(rows)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(t for _, t in kept) == sorted({t for _, t in rows})
    assert len({i for i, _ in kept}) == len(kept) and all(i is not None for i, _ in kept)
    assert (3, text("w3x")) in kept and (4, text("w4x")) in kept

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").groupBy("doc_id").count().collect()
    assert {r["doc_id"] for r in packed} == {i for i, _ in kept} and all(r["count"] <= 2 for r in packed)

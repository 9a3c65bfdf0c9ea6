"""The whole document pipeline over a small folder: copies and texts without letters go, the rest is packed."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, tmp_path):
    # Made-up documents.
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(120))
    clean = {k: text() for k in range(20)}
    near = clean[3].split()
    near[60] = "changed"
    rows = [(k, t, "en") for k, t in clean.items()]
    rows += [(100, clean[1].upper(), None), (101, " ".join(near), "en"), (102, "123 ?!", None), (103, None, "en"), (104, "", None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'web' source", "length(text) n_chars").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(clean) - {1, 3} | {100, 101}
    places = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 2048

"""The corpus pipeline on a small made-up corpus: every stage takes effect and keeps clean documents."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates, run
from tests.llm.helpers import documents, words


def test_stages(spark, tmp_path):
    r = random.Random(1)
    texts = [words(r.randrange(80, 300), i) for i in range(400)]
    toxic = [i % 5 == 0 for i in range(400)]
    for i in range(0, 400, 5):
        texts[i] += " snarkwit" + r.choice(["", "s", "ish"])
    passage, item = words(90, 9001), words(25, 9002)
    first = len(texts)
    texts += [passage + " " + words(60, 9003), words(70, 9004) + " " + passage]
    texts += [words(50, 9005) + " " + item + " " + words(40, 9006)]
    texts += [texts[1], texts[2] + " end", None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        path = f"{tmp_path}/stage{len(left)}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({row["doc_id"]: row["text"] for row in docs.collect()})
    clean = {i for i in range(len(texts)) if i >= 400 or not toxic[i]}
    assert set(left[0]) == clean
    assert set(left[1]) == clean - {first + 3, first + 4, first + 6}
    assert passage[20:60] not in left[2][first] + left[2][first + 1] and words(60, 9003) in left[2][first]
    assert all(left[2][i] == left[1][i] for i in left[2] if i not in (first, first + 1, first + 5))
    assert set(left[3]) == set(left[2]) - {first + 2}
    packed = run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in packed} == set(left[3])


def test_near_duplicates_are_judged_by_row(spark):
    texts = [words(80, 1), words(80, 2), words(80, 1), words(80, 3)]
    docs = documents(spark, texts).selectExpr("CASE WHEN doc_id = 3 THEN NULL WHEN doc_id = 2 THEN 5 ELSE 4 END AS doc_id", "text", "lang", "source", "n_chars")
    kept = drop_near_duplicates(spark, docs.union(docs), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(4, texts[0]), (4, texts[1]), (0, texts[3])])
    assert drop_near_duplicates(spark, docs.where("false"), "").collect() == []


def test_passages_of_over_fifty_words_are_cut(spark):
    passage = words(52, 7)
    texts = [words(60, k) + " " + passage + " " + words(60, 10 + k) for k in range(2)] + [words(60, 30) + " " + words(20, 7)]
    left = {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    for k in range(2):  # the letters that all made-up words share may go with the passage
        assert left[k].startswith(words(60, k)[:-1]) and left[k].endswith(words(60, 10 + k)[1:])
        assert len(left[k]) <= len(texts[k]) - len(passage)
    assert left[2] == texts[2]

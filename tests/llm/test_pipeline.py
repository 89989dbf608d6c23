"""All stages together on a small folder of tables that the test writes."""

import random

import corpus_pipeline
from shelfprice.llm import queries
from tests.llm.texts import edited, prose


def test_stages(spark, tmp_path):
    rng = random.Random(21)
    items = [prose(rng, 40) for _ in range(5)]
    passage = " ".join(prose(rng, 9) for _ in range(8))
    texts = {i: prose(rng, 150) for i in range(120)}
    texts[3] = texts[3].replace(".", "")  # one long line, which only the document join can compare
    junk = {i: " ".join(w for w in prose(rng, 12).split() for _ in range(20)) for i in range(120, 180)}
    copies = {200: edited(rng, texts[3], 2), 201: texts[4]}
    leaks = {210: texts[5][:300] + " " + items[1] + " " + prose(rng, 50)}
    shared = {220 + i: f"{prose(rng, 80)} {passage} {prose(rng, 80)}" for i in range(3)}
    rows = {**texts, **junk, **copies, **leaks, **shared, 300: None, 301: ""}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            kept.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, clean = kept
    assert set(junk).isdisjoint(good) and set(texts) | set(shared) <= set(good)
    assert set(good) - set(lines) == {201} and sum(passage in (t or "") for t in lines.values()) == 1
    assert 200 not in single and set(texts) | set(shared) <= set(single)
    assert set(single) - set(clean) == {210}
    packed = docs.groupBy("doc_id").sum("length").count()
    assert packed == len(clean)
    scores = {r.doc_id: r.predicted for r in queries.document_quality(spark, folder).collect()}
    assert len(scores) == len(rows) and all(scores[i] == 0 for i in junk) and all(scores[i] == 1 for i in texts)

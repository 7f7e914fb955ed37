"""Every stage of the corpus pipeline keeps the columns of its documents and does its own part."""

import random
from collections import Counter

import corpus_pipeline


def test_every_stage_takes_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("text_key", corpus_pipeline.F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.toArrow(), docs.schema)
        assert docs.count() > 0


def test_every_stage_takes_effect(spark, sf001):
    """Toxic, copied, leaked and secret texts are dealt with; the other documents stay as they are."""
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    ids = lambda frame: {r["doc_id"] for r in frame.select("doc_id").collect()}

    toxic, clean = (ids(labels.where(f"toxic = {kind}")) for kind in (1, 0))
    left = ids(stages["toxicity"](spark, docs, sf001))
    assert len(toxic & left) < 0.5 * len(toxic) and len(clean & left) > 0.95 * len(clean)

    # Invented texts, made up for the test: a near copy, a benchmark passage and a credential.
    draw = random.Random(1)
    prose = [" ".join("".join(draw.choice(("ba", "ko", "ri", "tu")) for _ in range(3)) for _ in range(90)) for _ in range(40)]
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text IS NOT NULL").orderBy("item_id").first()["text"]
    secret = "Xk9vQ2mL7pRt4Zw8Nb3Yc6Hd"
    texts = [*prose, prose[0] + " more", prose[1] + " " + item, prose[2][:300] + f' token = "{secret}" end']
    made_up = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert ids(stages["near duplicates"](spark, made_up, sf001)) in ({*range(43)} - {40}, {*range(43)} - {0})
    assert ids(stages["benchmark decontamination"](spark, made_up, sf001)) == {*range(43)} - {41}
    masked = {r["doc_id"]: r["text"] for r in stages["secret scan"](spark, made_up, sf001).collect()}
    assert secret not in masked[42] and all(masked[i] == texts[i] for i in range(42))
    # Sources a and b weigh 5 and 2 and hold about as many words each.
    mixed = Counter(r["source"] for r in stages["source mix"](spark, made_up, sf001).collect())
    assert 2 < mixed["a"] / mixed["b"] < 3

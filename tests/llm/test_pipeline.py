"""The whole pipeline on a small corpus with a known fate for every document."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    # Made-up words, a made-up password and a made-up benchmark item.
    dice = random.Random(9)
    prose = lambda n: " ".join("".join(dice.choices("aeiou", k=2)) + dice.choice(["st", "rm", "l"]) for _ in range(n))
    item, copied = prose(20), prose(200)
    texts = {1: prose(150), 2: copied, 3: copied, 4: f"{prose(30)} {item}", 5: f"{prose(80)} password: hunter22 {prose(80)}", 6: "12 - 34", 7: None}
    docs = [(k, t, "aa" if k < 5 else None, "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("one", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(out) == [1, 2, 5] or sorted(out) == [1, 3, 5]
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 and r.lang == "aa" for r in out.values())
    redacted = corpus_pipeline.redact_credentials(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    text = redacted.where("doc_id = 5").first().text
    assert "hunter22" not in text and "[secret]" in text

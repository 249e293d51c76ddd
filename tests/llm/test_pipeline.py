"""The whole pipeline on a few made-up documents."""

import numpy as np

import corpus_pipeline
from candela.llm import byte_bpe
from candela.llm.corpus import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, gone string, ids string"  # clashing names
ITEM = "which of the nine small moons was seen first by the crew of the second ship"


def prose(seed, n=160):
    rng = np.random.default_rng(seed)
    common = "the of and to a in is it that was for on".split()
    return " ".join(str(rng.choice(common)) if i % 3 == 0 else "".join(rng.choice(list("abdeghilmnorst"), 5)) for i in range(n))


def test_every_stage_takes_effect(spark, scratch):
    clean = {i: prose(i) for i in range(1, 40)}
    key = "QwErTyUiOpAsDfGhJkLzXcVbNm"
    rows = [(i, text) for i, text in clean.items()] + [
        (50, clean[3] + " more"), (51, clean[4]), (None, clean[5]), (52, "too short"), (53, None),
        (54, f"{prose(54)} {ITEM} {prose(55)}"), (55, f"{prose(56)} password = {key}7 {prose(57)}"), (56, prose(58, 60_000)),
    ]
    spark.createDataFrame([(*row, "en", "x", "y") for row in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    texts = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(found, tokenizer_path("byte_bpe_multi_50k.tiktoken")).collect()}
    assert set(texts) == {*clean, 55, 56}
    assert all(texts[i] == text for i, text in clean.items()) and texts[56] == rows[-1][1]
    assert key not in texts[55] and "[SECRET]" in texts[55]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

"""The corpus stages on made-up rows with nulls, copies and clashing column names."""
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rankframe.llm.tokens import tokenizer_file


def words(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


@pytest.fixture()
def tables(spark, tmp_dir):
    spark.createDataFrame([(1, words("item", 15)), (2, None)], "item_id long, text string") \
        .write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(1, words("a", 100)), (2, words("a", 99)), (3, words("b", 30) + " " + words("a", 60)), (4, "too short"),
            (5, None), (6, words("c", 40) + " " + words("item", 15)), (7, words("d", 60)), (7, words("d", 60)),
            (None, words("e", 50))]
    spark.createDataFrame([(i, t, "en", "src", len(t or ""), 1, "x") for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, quality long, row string") \
        .write.parquet(f"{tmp_dir}/documents.parquet")
    return tmp_dir


def test_every_stage_acts_on_what_the_one_before_left(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        docs = corpus_pipeline.materialize(after, "stage")
        left.append(sorted((r["doc_id"] or 0) for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 6, 7, 7], [0, 1, 3, 6, 7], [0, 1, 3, 6, 7], [0, 1, 3, 7]]
    cut = docs.where("doc_id = 3").first()
    assert cut["text"].split() == words("b", 30).split() and cut["n_chars"] == len(cut["text"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokenizer, packed = Tokenizer.from_file(tokenizer_file()), {}
    for sequence in corpus_pipeline.run(spark, tables).collect():
        for piece in sequence["pieces"]:
            ids = np.frombuffer(sequence["tokens"], f"<u{sequence['id_bytes']}")
            ids = ids[piece["offset"]:piece["offset"] + piece["length"]].tolist()
            packed[piece["doc_id"]] = tokenizer.decode(ids[:-1])
    assert packed == texts and len(packed) == 4


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import generate_prose, generate_words
from tests.support import create_arrow_table, rows
from tillhouse.llm import recipe
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, size string"


def write_corpus(corpus_dir, texts, labels=(), items=()):
    documents = [
        (doc_id, text, None, [None, "a", "b"][i % 3], None, "x", "y", "z")
        for i, (doc_id, text) in enumerate(texts)
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, documents),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", labels),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", items),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: generate_prose(rng, 15) for doc_id in range(90)} | {
        None: generate_prose(rng, 15),
        90: generate_prose(rng, 600),
    }
    # Synthetic, deliberately garbled texts.
    low_quality = {
        doc_id: " | ".join(generate_words(rng, 50)) for doc_id in range(100, 130)
    } | {130: None, 131: ""}
    item_text = generate_prose(rng, 5)
    injected = {
        200: clean[1],
        201: f"{clean[2]} The end.",
        300: f"{generate_prose(rng, 15)} {item_text}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(130)]
    corpus_dir = write_corpus(
        tmp_path,
        [*(clean | low_quality | injected).items(), (3, clean[3])],
        labels,
        [(1, item_text), (2, None)],
    )

    docs, counts_by_stage = recipe.read(spark, corpus_dir, "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        counts_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert counts_by_stage["quality"] == Counter([*clean, *injected, 3])
    assert counts_by_stage["near_duplicates"] == Counter([*clean, 300])
    assert counts_by_stage["decontamination"] == Counter([*clean])
    assert (
        set(counts_by_stage["mixing"].values()) == {1, 2}
        and counts_by_stage["mixing"].keys() <= clean.keys()
    )
    assert counts_by_stage["sharding"] == counts_by_stage["mixing"]
    assert len(set(rows(docs, "shard", "slot"))) == counts_by_stage["mixing"].total()
    assert set(rows(docs, "score", "row", "size")) == {("x", "y", "z")}


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]

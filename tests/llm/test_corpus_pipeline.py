"""The whole pipeline removes toxic texts, copies and benchmark passages, and keeps everything else."""

import corpus_pipeline
from daybrief.sources.tables import read_table
from tests.llm.texts import made_up_texts

FIRST_ID = 10**9


def test_pipeline_removes_what_it_should_and_keeps_clean_texts(spark, small, tmp_path):
    documents, labels = read_table(spark, small, "documents"), read_table(spark, small, "labels")
    benchmark = read_table(spark, small, "benchmark")
    passage = max((r.text for r in benchmark.select("text").collect()), key=len)
    # Documents made up for the test: clean texts, copies of the first one, one around a benchmark
    # passage, and texts with invented abuse. Most clean and abusive ones are labelled.
    texts = [text for text in made_up_texts(200) if len(text.split()) > 40]
    clean, others = texts[::2], texts[1::2]
    copies = [clean[0], clean[0].upper()]
    leak = f"{others[0][:60]} {passage} {others[1][:60]}"
    toxic = [text.replace(" ", " grobblefink ", 1) + " you snarvewit" for text in others]
    made_up = [*clean, *copies, leak, *toxic]
    marked = [(FIRST_ID + i, 1, 0) for i in range(5, len(clean))]
    marked += [(FIRST_ID + i, 1, 1) for i in range(len(made_up) - len(toxic), len(made_up) - 5)]
    planted = spark.createDataFrame(
        [(FIRST_ID + i, text, "en", "made up", len(text)) for i, text in enumerate(made_up)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    folder = str(tmp_path)
    documents.unionByName(planted.select(*[planted[f.name].cast(f.dataType) for f in documents.schema])).write.parquet(
        f"{folder}/documents.parquet"
    )
    marks = spark.createDataFrame(marked, "doc_id bigint, quality int, toxic int")
    labels.unionByName(marks.select(*[marks[f.name].cast(f.dataType) for f in labels.schema])).write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "length", "doc_tokens").collect()
    kept = {r.doc_id for r in pieces}
    assert {i for i in kept if i >= FIRST_ID} == set(range(FIRST_ID, FIRST_ID + len(clean)))
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    left = [r.text for r in documents.collect() if r.doc_id in kept]
    assert len(left) == len(set(left)) > documents.count() / 2

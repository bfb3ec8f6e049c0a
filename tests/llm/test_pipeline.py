import random

import corpus_pipeline
from tallyhouse.llm.staging import stage
from tests.llm.support import collect_by_doc_id, generate_text, write_corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 100), "aa", "web" if n % 10 else "books")
        for n in range(300)
    ]
    rows += [
        (300, generate_text(rng, 100, "cc"), None, "web"),
        (301, None, "aa", "web"),
        (302, rows[1][1].upper(), "aa", "web"),
        (303, rows[2][1] + " kalo", "aa", "web"),
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped = {}
    for name, transform in corpus_pipeline.STAGES:
        input_ids = set(collect_by_doc_id(docs))
        docs = stage(transform(spark, docs, data_dir)).rows
        dropped[name] = input_ids - set(collect_by_doc_id(docs))

    sampled_out = dropped.pop("mixing")
    assert dropped == {
        "language_id": {300, 301},
        "exact_dedup": {1},
        "near_dedup": {303},
        "packing": set(),
    }
    assert 120 < len(sampled_out) < 190
    assert sum(doc_id % 10 == 0 for doc_id in sampled_out) < 5
    assert set(collect_by_doc_id(corpus_pipeline.run(spark, data_dir))) == set(
        collect_by_doc_id(docs)
    )

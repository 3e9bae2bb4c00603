"""The stages of the corpus pipeline over small documents with odd rows."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import curriculum, pieces, simhash
from encore.sources.storage import materialize
from tests.llm.rows import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, due_at int, fingerprint int"


def test_each_stage_drops_only_what_it_is_for(spark, tmp_path):
    row = lambda doc_id, text, source: (doc_id, text, None, source, len(text or ""), "extra", doc_id, None)
    clean = [row(i, text, source) for i, text, source, *_ in documents()]
    # The insults are made up for this test.
    toxic = [row(1000 + i, f"{text} you 1d10t", source) for i, text, _, source, *_ in clean[:40]]
    folder = str(tmp_path)
    spark.createDataFrame([(r[0], int(r[0] >= 1000)) for r in clean + toxic] + [(5000, None)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([*clean, *toxic, row(None, "a text that has no id", None)], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)

    def after(name, docs):
        kept = materialize(stages[name](spark, docs, folder), "stage-test")
        assert name == "piece encoding" or kept.columns == docs.columns
        return kept

    ids = lambda docs: Counter(r.doc_id for r in docs.select("doc_id").collect())
    scored = after("toxicity", docs)
    assert ids(scored) == Counter([None, *(r[0] for r in clean)])
    lines = after("line dedup", scored)
    assert ids(lines) == ids(scored) and lines.filter("n_chars <> length(text)").count() == 0
    assert lines.agg(F.sum("n_chars")).first()[0] < scored.agg(F.sum("n_chars")).first()[0]
    single = after("near-duplicates", lines)
    groups = {r.component_id for r in simhash.near_duplicates(lines).collect()}
    assert ids(single) == Counter(groups | {None})
    mixed = after("source mix", single)
    assert ids(mixed).keys() <= ids(single).keys() and max(ids(mixed).values()) <= 2
    encoded = after("piece encoding", mixed)
    texts = Counter(r[0] for r in encoded.select(pieces.text_of(F.col("piece_ids"))).collect())
    assert texts == Counter(r.text or "" for r in mixed.collect())


def test_positions_restore_the_training_order(spark, tmp_path):
    # Later documents are longer, so the files that hold them are read first.
    docs = spark.createDataFrame([(i, f"{i} " * (1 + i * i // 50), None, "a", 0, None, 0, 0) for i in range(400)], SCHEMA)
    ordered = docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id")
    encoded = materialize(corpus_pipeline.encode(spark, materialize(ordered, "ordered"), ""), "encoded")
    assert [r.doc_id for r in encoded.collect()] != list(range(400))
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == list(range(400))

    schedules = curriculum.cyclic_schedules(docs, [5.0, 2.0, 1.0])
    due = sorted((t, r.doc_id) for r in curriculum.mix(docs, schedules).collect() for t in r.positions)
    stored = materialize(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    encoded = materialize(corpus_pipeline.encode(spark, stored, ""), "encoded")
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == [i for _, i in due]


def test_no_documents_give_no_pieces(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

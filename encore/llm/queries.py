"""The operators applied to whole tables of a data folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import curriculum, lexical, line_runs, page_text, pieces, projection_forest, simhash, toxicity, virtual_slots, warc
from encore.sources.storage import fresh_folder, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by the CRC of the id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7) of every
    document, by a model that has not seen the labels of held-out ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, which weighs them 5, 2 and
    1 in turn and holds one and a half times the words there are."""
    docs = _table(spark, folder, "documents")
    return curriculum.mix(docs, curriculum.cyclic_schedules(docs, [5.0, 2.0, 1.0])).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times", "positions")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, their number, and whether they decode to its text."""
    encoded = _table(spark, folder, "documents").select("doc_id", pieces.checked_piece_ids(F.col("text")).alias("new"))
    return encoded.select("doc_id", "new.piece_ids", F.size("new.piece_ids").alias("n_pieces"), "new.restored")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many were dropped as repeated elsewhere, and the SHA-256
    of what is left."""
    left = line_runs.strip_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document in hexadecimal and the smallest doc_id of its group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return projection_forest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its capture reads after all have been written to web archives."""
    archives = fresh_folder(spark, "archives")
    warc.write_pages(_table(spark, folder, "pages"), archives)
    page = F.element_at("metadata.fields", "page-id").cast("long")
    read = warc.captures(warc.read_records(spark, archives, payloads=False)).select(
        "capture_id", page.alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers_id"))
    read = materialize(read, "captures")
    first = read.filter("record_type = 'response'").select(
        F.col("capture_id").alias("refers_id"), F.col("page_id").alias("refers_to"))
    return read.join(first, "refers_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of eight shards of nearly equal bytes for every document."""
    rows = virtual_slots.records(_table(spark, folder, "documents"))
    heavy = virtual_slots.heavy_texts(rows, shards=8)
    rows = virtual_slots.in_slots(rows, heavy)
    slot_map = virtual_slots.SlotMap.balanced(virtual_slots.slot_sizes(rows), shards=8, dealt_out=heavy)
    slot_map.save(spark, fresh_folder(spark, "slot-map"))
    return virtual_slots.place(rows, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", page_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))

"""The corpus operators applied to the corpus tables with their standing parameters.

Each job takes ``(spark, data_dir)`` and reads ``{data_dir}/{table}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (archives, byte_pairs, decontamination, language, licences, near_duplicates, neighbours, passages,
                            periodic, secrets, sharding, token_alignment, toxicity)
from cohortlens.session import fresh_work_path

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _part(column: str, parts: int):
    """A fixed split of ids into parts, by the CRC-32 of the id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the ids is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _part("doc_id", 4) == 2
    labels = _table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score(documents, toxicity.train(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new web archive and report its records as read back.

    Payloads of responses are read and their digests taken anew; revisits have
    none, so their size and digest are those that their headers state.
    """
    path = fresh_work_path(spark, "pages-archive")
    archives.write_archive(archives.page_records(_table(spark, data_dir, "pages")), path)
    records = archives.read_archive(spark, path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the documents into shards of nearly equal bytes, copies of a text together."""
    placed = sharding.shards_by_size(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the ids is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 3) == 1
    found = language.identify(documents, language.train(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; report what is left."""
    kept = passages.without_repeats(_table(spark, data_dir, "documents"), min_words=13)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in runs of ten words of a benchmark item."""
    spans = decontamination.benchmark_spans(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    hit = F.expr("aggregate(spans, 0L, (s, x) -> s + x.end - x.start)")
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return spans.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families named in each document, and how many notices it has."""
    notices = licences.licence_notices(_table(spark, data_dir, "documents"))
    return notices.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licences"),
                          F.size("notices").alias("n_notices"),
                          F.array_min("notices.probability").alias("least_probability"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both."""
    vocabulary = byte_pairs.vocabulary_path()
    tokens = byte_pairs.encode(_table(spark, data_dir, "documents"), vocabulary)
    counted = tokens.select(F.struct("doc_id", F.size("token_ids").cast("long").alias("n_tokens")).alias("row"), "token_ids")
    return byte_pairs.spell(counted, vocabulary, id_column="row").select(
        "row.doc_id", "row.n_tokens", F.sha2("decimals", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = fresh_work_path(spark, "aligned-tokens")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    ranked = token_alignment.rank_links(spark.read.parquet(path), token_alignment.piece_count(pieces))
    return ranked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: counts and a digest of keys found by their
    name or form, and the spans of all kinds."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    kinds = [rule.kind for rule in secrets.KEY_RULES]
    keys = F.filter("secrets", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *map(of_kind, kinds), F.sha2(listed(keys), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's stretches of 24 words or more that repeat three times or more,
    the one with the most repeats, and digests of all of them and of the text without the repeats."""
    found = periodic.find_runs(documents, least=24, times=3)
    most = F.array_min(F.transform("runs", lambda x: F.struct(-(x["length"] / x["period"]), x["start"], x["period"], x["length"])))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    words = F.trim(F.regexp_replace(F.coalesce("collapsed", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"))

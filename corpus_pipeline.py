"""Prepare a raw text corpus for training, stage by stage.

Each stage takes the documents that its predecessor kept, read from Parquet, and
returns the documents it keeps, with the columns of the table; the last returns
their tokens. ``run`` writes every stage's result as Parquet in the shared work
folder and reads it again, so no stage is computed twice and a lost executor
costs only its own tasks.

A stage decides on rows, not on values of ``doc_id``: documents without an id,
or with one that others have too, are each kept or dropped by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_pairs, decontamination, language, near_duplicates, passages
from cohortlens.session import fresh_work_path

MIN_LANGUAGE_SCORE = 0.4
BENCHMARK_WORDS = 10
SEEDS = 16


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of a Parquet table as ``doc``, with its text and a number ``row``
    of its own, made of a hash of its file's path and its place in the file. It is
    the same however often and on whatever machines the table is read. No two files
    share a hash: the first seed without a clash is taken."""
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = docs.select(path.alias("path"), place.alias("place")).groupBy("path").agg(F.max("place").alias("last"))
    hashes = files.select("last", *[F.xxhash64("path", F.lit(seed)) for seed in range(SEEDS)]).collect()  # a row per file
    bits = max((row.last for row in hashes), default=0).bit_length()
    seed = next(i for i in range(SEEDS) if len({row[i + 1] >> (bits + 1) for row in hashes}) == len(hashes))
    number = F.shiftleft(F.shiftrightunsigned(F.xxhash64(path, F.lit(seed)), bits + 1), bits) + place
    return docs.select(number.alias("row"), "text", F.struct(*docs.columns).alias("doc"))


def _keep(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    return rows.join(chosen.select("row"), "row", "left_semi").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that fit no language well."""
    rows = numbered(docs)
    model = language.train(rows.select("row", "text", "doc.lang"), id_column="row")
    found = language.identify(rows, model, id_column="row")
    return _keep(rows, found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = numbered(docs)
    return _keep(rows, near_duplicates.near_duplicate_groups(rows, id_column="row").filter("row = class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    rows = numbered(docs)
    kept = passages.without_repeats(rows, id_column="row", min_words=50).filter("n_removed < n_words").select(
        "row", F.when(F.col("n_removed") > 0, F.col("kept_text")).alias("kept_text"))
    text = F.coalesce("kept_text", "doc.text")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.join(kept, "row").select([changed[name].alias(name) if name in changed else F.col("doc")[name].alias(name)
                                          for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item. Items of
    fewer words, which clean documents may hold too, are left out."""
    rows = numbered(docs)
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    words = F.regexp_count("text", F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"))
    spans = decontamination.benchmark_spans(rows, benchmark.filter(words >= BENCHMARK_WORDS), id_column="row", window=BENCHMARK_WORDS)
    return _keep(rows, spans.filter("size(spans) = 0"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    tokens = byte_pairs.encode(docs, byte_pairs.vocabulary_path())
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

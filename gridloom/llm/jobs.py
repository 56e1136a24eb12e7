"""Ready-made jobs over a folder of Parquet tables: ``documents``, ``pages``, ``conversations``, ``benchmark``, ``labels``.

Each job is a function ``(spark, tables_dir) -> DataFrame`` with production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import chat, contamination, grades, lines, near, packing, pages, passages, phrases, quality, secrets


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with loss masks."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the strict policy for every document."""
    bits, documents = F.col("failures"), _table(spark, tables_dir, "documents")
    return quality.ledger(documents, telling=quality.learn_telling(documents, _table(spark, tables_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE, bits)).alias("base_failed"), quality.passes(quality.STRICT, bits).alias("kept"),
        "failures", "n_lines", "n_capitals", "n_insults", "abuse_percent")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, and all spans as ``kind:start:end``."""
    base = [r.kind for r in secrets.BASE_RULES]
    spans = F.col("spans")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return secrets.find_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), listed(spans).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows in every document: words hit and a digest of the items found."""
    found = contamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document among texts that share 80% of their four-word shingles."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"), words_per_shingle=4).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade and chance of the best grade, from a model fitted to the rated ones.

    A document's grade is a point for quality and a point for not being toxic.
    """
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    best = F.element_at("tails", -1)
    return grades.grade(documents, grades.fit(documents, ratings)).select(
        "doc_id", "expected_grade", best.alias("best_chance"), (best >= 0.5).alias("kept"), "tails")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those seen before in the corpus up to two edits, and those to take out."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another one."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))

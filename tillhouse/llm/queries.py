"""Named jobs of the training-data operators: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import audit, decontaminate, jaccard, language, lattice, licenses, packing, pages, pieces, privacy, scoring


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file, by default the byte-level BPE definition, in a folder or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is at least 0.95."""
    return lattice.vector_links(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document; the score is 1 for a whole notice and 0.5 for a name alone."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    named = F.filter("matches", lambda m: ~m["notice"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    notice = F.exists("matches", lambda m: m["notice"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.get(named, F.lit(0))["word"].alias("first_word"), F.get(named, F.size(named) - 1)["word"].alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(notice, 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document fits a masked language model of all documents."""
    docs = _table(spark, data_dir, "documents")
    return scoring.score_documents(docs, scoring.train(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with benchmark items, word substitutions allowed."""
    return decontaminate.leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to at least 85 percent."""
    return jaccard.shingle_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from all labelled documents but a held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "languages")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048, with a checksum of the ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    found = privacy.find_private_spans(_table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, privacy.FORMATS), F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document's SentencePiece ids, and of the text they decode to."""
    found = pieces.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file(name="piece_bpe_32k.model"))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    return audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))

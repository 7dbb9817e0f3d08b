"""The text operators applied to the tables of a data folder.

Each query takes (spark, data_dir) and returns one row per document, page or
piece. ``documents`` has (doc_id, text, source, ...), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    block_repeats,
    lexical_search,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_text,
    secret_scan,
    source_mix,
    token_store,
    tokens,
    toxicity,
)
from ledgerline.session import new_workspace
from ledgerline.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on two thirds of the labelled ones.

    Documents whose crc32 of the id leaves 1 modulo 3 are held out of
    training, so the scores of those that have a label measure the model.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labelled = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").where(~held_out).join(labelled, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, keys and tokens in every document."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def source_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3 in turn takes of every document."""
    return source_mix.mix_report(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a new store, and read their places and digests back."""
    path = new_workspace(spark, "token-store")
    tokenizer = tokens.tokenizer_text("word_bpe_49k.json", tokenizer_dir)
    token_store.write_store(read_table(spark, data_dir, "documents"), tokenizer, path)
    return token_store.read_digests(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens."""
    tokenizer = tokens.tokenizer_text("byte_bpe_50k.json", tokenizer_dir)
    return packing.packed(read_table(spark, data_dir, "documents"), tokenizer)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts and comments."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    return repeated_text.removal_report(read_table(spark, data_dir, "documents"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of the table ``benchmark`` best."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = lexical_search.best_documents(docs, items)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of an earlier one, and a digest of the others."""
    kept = block_repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

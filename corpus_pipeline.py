"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet in the cluster's shared work folder and read again as the
next stage's ``docs``. All stages but the last keep the columns of
``documents``:

1. documents that fail the quality rules go;
2. of each group of near-duplicates, one document stays;
3. secrets in the texts are masked;
4. documents are dropped or repeated to meet each source's target share;
5. what is left is tokenized, cut and packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import near_duplicates, packing, quality, secret_scan, source_mix, tokens
from ledgerline.llm.batches import written
from ledgerline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_first(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mix.mixed(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.packed(docs, tokens.tokenizer_text("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_deduplication", near_deduplication),
    ("secret_masking", secret_masking),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace("_", "-"))
    return docs

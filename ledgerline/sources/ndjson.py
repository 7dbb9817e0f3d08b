"""Newline-delimited JSON feeds, plain or gzipped (the codec follows the file extension)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.card_files import relative_name

_BLANK = r"^\s*$"

# Compression suffixes that name a codec, not the feed file.
_CODEC_SUFFIX = r"\.(gz|bz2|zst|deflate|lz4|snappy)$"


def read_lines(spark: SparkSession, folder: str, keep_blank: bool = False) -> DataFrame:
    """Every line of every file under ``folder`` as (feed_file, line).

    ``feed_file`` is the path relative to ``folder`` without a codec suffix, so
    a gzipped feed reads with the same names as the plain one. Blank lines
    (empty or white space only) are skipped unless ``keep_blank``. Plain files
    split across tasks; a gzipped file is read by one task.
    """
    name = F.regexp_replace(relative_name(F.col("_metadata.file_path"), folder), _CODEC_SUFFIX, "")
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, lineSep="\n")
        .select(name.alias("feed_file"), F.col("value").alias("line"))
    )
    return lines if keep_blank else lines.filter(~F.col("line").rlike(_BLANK))


def write_lines(lines: DataFrame, out_dir: str, compression: str = "gzip") -> None:
    """Write the single string column of ``lines`` as text files, one value per line."""
    lines.write.mode("errorifexists").option("compression", compression).text(out_dir)


def record_json(fields: dict[str, Column]) -> Column:
    """One JSON object text per row; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})

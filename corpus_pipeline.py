"""Convert a table of documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage
is materialized to the session's shared folder and read back by the next, so losing an executor
only reruns its in-flight tasks. This script is part of :mod:`fleetgauge.llm`.

Each stage inherits its handling of nulls, empty and long texts, duplicate rows, extra columns and
empty tables from the operator it calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.decontamination import remove_contamination
from fleetgauge.llm.frames import materialize
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.packing import pack_documents, padded_sequences
from fleetgauge.llm.pii import redact_pii
from fleetgauge.llm.queries import read_table, toxicity_model
from fleetgauge.llm.toxicity import drop_toxic
from fleetgauge.session import build_session


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts, null ids and duplicate rows are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80 percent five-word shingle similarity), keeping the smallest id.

    Duplicate rows are kept once. Texts without words never match others, and null ids rank last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Null text is kept."""
    return _refresh_char_count(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and null text."""
    return _refresh_char_count(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 1,024-token sequences. Null or empty text is one EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    padded_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()

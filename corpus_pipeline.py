"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output and the source directory. All but the last preserve
the input schema, including any extra columns. Any column may be null, texts may be of any length, rows may be
duplicated, and empty input produces empty output. Null and empty texts are dropped by the rule-based filter
at the latest; duplicate rows are dropped during deduplication.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.packing import assemble_sequences, pack_pieces
from ledgerloom.llm.quality_classifier import filter_by_quality
from ledgerloom.llm.quality_rules import filter_by_rules
from ledgerloom.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_into_pieces,
    train_quality_model_from_source,
    read_table,
)
from ledgerloom.llm.secret_scan import redact_secrets
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.session import create_session_builder
from ledgerloom.storage.scratch import materialize


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, train_quality_model_from_source(spark, sf_dir))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a weighted vote of the quality rules."""
    return filter_by_rules(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and packed position. Empty text yields only EOS."""
    return pack_pieces(tokenize_into_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    folders = parser.parse_args()
    assemble_sequences(
        run(create_session_builder().getOrCreate(), folders.source)
    ).write.parquet(folders.output)

"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``pages`` tables.

Each query applies one operator to a full table and replaces large outputs with digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.crf import LinearChainCRF
from ledgerloom.llm.html_extraction import extract_main_text
from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.piece_tokenizer import PieceModel, decode_ids, encode_texts
from ledgerloom.llm.quality_classifier import score_quality, train_quality_model
from ledgerloom.llm.quality_rules import evaluate_quality_rules
from ledgerloom.llm.secret_scan import scan_secrets
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.token_pieces import split_into_pieces
from ledgerloom.llm.vocabularies import resolve_vocabulary_path

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
COUNTED_KINDS = ("assign", "access", "hex")


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the weighted quality rules."""
    evaluated = evaluate_quality_rules(
        read_table(spark, source, "documents"), carry=["doc_id"]
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def sentencepiece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_MODEL, tokenizers))
    return decode_ids(
        encode_texts(read_table(spark, source, "documents"), model), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the three most common kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_layout(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 1,024-token training sequences, with a checksum of its token IDs."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, source, "documents"), tokenizers).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its connected component (Hamming distance at most 2)."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score from the line-level CRF. A fifth of the labels are ``held_out`` for evaluation."""
    scored = score_quality(
        read_table(spark, source, "documents"),
        train_quality_model_from_source(spark, source),
    )
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _fold(3) == 1
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_quality_model_from_source(spark: SparkSession, source: str) -> LinearChainCRF:
    """Train the line-level CRF on the documents in ``source``, excluding the held-out labels."""
    labels = read_table(spark, source, "labels").where(_fold(5) != 0)
    return train_quality_model(read_table(spark, source, "documents"), labels)


def tokenize_into_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Split documents into pieces of at most 1,024 byte-level tokens, with a checksum of each piece's ``ids``."""
    tokenizer_path = resolve_vocabulary_path(BYTE_TOKENIZER, tokenizers)
    pieces = split_into_pieces(
        docs.select("doc_id", "text"), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null IDs get a null fold and are therefore excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

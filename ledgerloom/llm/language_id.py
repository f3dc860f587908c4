"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_batch_udf, slices
from ledgerloom.llm.columns import to_valid_utf8, with_struct_fields
from ledgerloom.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams, text_code_lengths
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trees: list[ContextTree]
    order: int

    def identify(self, texts: pa.Array) -> pa.Array:
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        if is_scorable.any():
            bits = text_code_lengths(texts.filter(is_scorable), self.trees, self.order)
            label_indices[is_scorable], min_bits[is_scorable] = bits.argmin(
                axis=1
            ) + 1, bits.min(axis=1)
            scores[is_scorable] = 1 / np.exp2(min_bits[is_scorable, None] - bits).sum(
                axis=1
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores, pa.array(min_bits, mask=~is_scorable)],
            ["lang_pred", "score", "bits"],
        )


def train_language_model(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    order: int = 3,
    sample_bytes: int = 4 << 20,
) -> LanguageModel:
    """Build a context tree of depth ``order`` per language from the rows that have both a language and a text.

    Each language is trained on a hash-based sample of whole, deduplicated texts totaling at most
    ``sample_bytes``; the first hash bucket is always included regardless of its size. This limit also bounds
    the number of n-grams per language and depth.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    ngrams, counts = (
                        pa.array(extract_ngrams(texts, order)[0])
                        .value_counts()
                        .flatten()
                    )
                    yield pa.record_batch(
                        [pa.repeat(language, len(ngrams)), ngrams, counts],
                        ["lang", "gram", "count"],
                    )

    labeled_docs = docs.select(
        F.col(lang).cast("string").alias("lang"), to_valid_utf8(text).alias("text")
    )
    sample = _sample_per_language(
        labeled_docs.where("lang IS NOT NULL AND text <> ''"), sample_bytes
    )
    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    tables = (
        ngram_counts.filter(pc.field("lang") == language) for language in languages
    )
    trees = [
        ContextTree.of(table["gram"].to_numpy(), table["count"].to_numpy(), order)
        for table in tables
    ]
    return LanguageModel(languages, trees, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and the code length ``bits``.

    Texts are encoded in full regardless of length, and ties are broken by language name. A text that is null or
    has no letters gets ``und`` with score 0 and null bits, as does every text if the model has no languages.
    Duplicate rows get identical results, existing output columns are overwritten, and empty input yields no rows.
    """
    return with_struct_fields(
        docs,
        apply_batch_udf(
            model.identify,
            "lang_pred string, score double, bits double",
            to_valid_utf8(text),
        ),
    )


def _sample_per_language(labeled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language by hashing texts into buckets (``lot``) and taking the smallest buckets first.

    Each bucket is about 2% smaller than the previous one, so a few thousand sums per language are enough to
    find the cutoff regardless of corpus size.
    """
    text_hash = F.xxhash64("text")
    bucket = F.floor(-32 * F.log2((F.shiftrightunsigned(text_hash, 11) + 1) / 2.0**53))
    bucketed_docs = labeled_docs.withColumn("lot", bucket)
    distinct_text_sizes = bucketed_docs.select(
        "lang", "lot", text_hash, F.octet_length("text").alias("bytes")
    ).distinct()
    smallest_first_window = Window.partitionBy("lang").orderBy(F.desc("lot"))
    cutoffs = (
        distinct_text_sizes.groupBy("lang", "lot")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("so_far", F.sum("bytes").over(smallest_first_window))
        .where((F.col("so_far") <= sample_bytes) | (F.col("so_far") == F.col("bytes")))
        .groupBy("lang")
        .agg(F.min("lot").alias("last_lot"))
    )
    docs_with_cutoff = skewed_lookup(
        bucketed_docs, materialize(cutoffs, "language-lots"), "lang", how="inner"
    )
    return docs_with_cutoff.where("lot >= last_lot").select("lang", "text").distinct()

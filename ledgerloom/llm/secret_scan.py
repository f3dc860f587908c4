"""Credential detection and redaction using only Spark built-in functions.

Strong patterns are always reported. Weak patterns, such as a username, a random-looking token or an
endpoint, are harmless alone and are reported only when a complementary part of the credential is nearby.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.logic import any_of
from ledgerloom.llm.bloom import split_by_membership
from ledgerloom.llm.columns import document_key, unique_column_name, to_valid_utf8
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"

# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 200

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, linked: boolean>>"
_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_BLOCK_SIZE = 1024

# Java regex checks explicitly listed characters in a single lookup, but tests ranges sequentially.
_KEY_CHARACTERS = f"{ascii_letters}{digits}+/_-"

# Variable names that commonly hold secrets, passwords, accounts and hosts.
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_PASSWORD_NAMES = "(?i:pass(?:word|wd|phrase)?|pwd)"
_ACCOUNT_NAMES = (
    "(?i:user(?:_?name)?|login|uid|(?:client|app|account|key)_?(?:id|name))"
)
_HOST_NAMES = "(?i:host(?:name)?|server|endpoint)"

# Documented token prefixes for GitHub, GitLab, Slack, Stripe, Google, npm and PyPI.
_TOKEN_PREFIXES = "gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_(?=[A-Za-z0-9]{36})|pypi-AgE"


@dataclass(frozen=True)
class Prefilter:
    """A cheap check that a text contains one of ``literals`` and matches ``pattern``. Unset conditions are skipped."""

    literals: tuple[str, ...] = ()
    pattern: str = ""

    def is_in(self, text: Column) -> Column:
        has_literal = (
            any_of(map(text.contains, self.literals)) if self.literals else F.lit(True)
        )
        return has_literal & text.rlike(self.pattern) if self.pattern else has_literal


def _assignment_prefilter(name_pattern: str) -> Prefilter:
    """Build a prefilter for assignments to names that match ``name_pattern``.

    Uses a lookbehind from each ``:`` or ``=``, since these are rarer than letters. An operator preceded by
    multiple spaces always passes.
    """
    return Prefilter(
        (":", "="), rf"""[:=](?<=(?:{name_pattern}["']?\x20?|\x20\x20)[:=])"""
    )


# Matches 20 consecutive key characters by skipping to the last non-key character in the next 20 until there is none.
_LONG_WORD_PREFILTER = Prefilter(
    pattern=rf"(?s)\A(?:.{{0,19}}[^{_KEY_CHARACTERS}])*+.{{20}}"
)


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost, non-overlapping matches of ``pattern`` that also contain a match of ``confirmed_by``.

    Only texts that pass the ``cue`` prefilter are searched, so it must have no false negatives. The default
    prefilter accepts all texts.
    """

    name: str
    role: str
    pattern: str
    confirmed_by: str = ""
    is_weak: bool = False
    cue: Prefilter = Prefilter()


# Detectors for credentials and their parts. This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"{_SECRET_NAMES}{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        confirmed_by=r"""^[^:=]*+[:=]\x20*+["']?+.{8}""",
        cue=_assignment_prefilter(_SECRET_NAMES),
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", cue=Prefilter(("AKIA",))),
    Detector("hex", SECRET, "[0-9a-f]{32,}", cue=_LONG_WORD_PREFILTER),
    Detector(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:\s|\\[nr])*+(?:(?:Comment|DEK-Info|Proc-Type|Version): [^\n\\]*+|[A-Za-z0-9+/=]{16,}+))++"
        r"(?:[\s\\A-Za-z0-9+/=]{0,64}+-----END [A-Z ]{0,40}+-----)?",
        cue=Prefilter(("-----BEGIN ",)),
    ),
    Detector(
        "issued_token",
        SECRET,
        rf"(?<![\w-])(?:{_TOKEN_PREFIXES})[\w-]{{20,}}+",
        confirmed_by="[0-9]",
        cue=_LONG_WORD_PREFILTER,
    ),
    Detector(
        "web_token",
        SECRET,
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        cue=Prefilter((".eyJ",)),
    ),
    Detector(
        "short_password",
        SECRET,
        rf"""{_PASSWORD_NAMES}{_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}""",
        is_weak=True,
        cue=_assignment_prefilter(_PASSWORD_NAMES),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s:/@]++:[^\s/@]++(?=@)",
        is_weak=True,
        cue=Prefilter(("://",)),
    ),
    Detector(
        "random_word",
        SECRET,
        rf"(?<![{_KEY_CHARACTERS}])[{_KEY_CHARACTERS}]{{20,}}+={{0,2}}",
        confirmed_by="^(?=[^0-9]*+[0-9])(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?!.*[a-z]{7})",
        is_weak=True,
        cue=_LONG_WORD_PREFILTER,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"{_ACCOUNT_NAMES}{_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        is_weak=True,
        cue=_assignment_prefilter(_ACCOUNT_NAMES),
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?<![a-z])[a-z]++://[\w.-]++(?::\d++)?+(?![:@])"
        r"|(?<=@)(?<=://[^\s/@]{1,200}@)[\w.-]++(?::\d++)?"
        rf"|{_HOST_NAMES}{_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}"
        r"|(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?::\d++)?(?!\w)",
        is_weak=True,
        cue=Prefilter(
            pattern=rf"://|{_assignment_prefilter(_HOST_NAMES).pattern}|\.\d"
        ),
    ),
)

# A scope ends at a blank line, a [section] header or a line of dashes.
_SCOPE_BOUNDARY = Detector(
    "boundary", BOUNDARY, r"\n[ \t\r]*+(?:\[[^\[\]\n]++\]|-{3,}+)?[ \t\r]*+(?=\n)"
)


def scan_secrets(
    docs_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a ``spans`` column with each finding's ``kind``, ``start``, ``end`` and ``linked`` flag.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by ``detectors`` order.
    Two matches are linked if exactly one is a secret, they share a scope, they do not overlap and they are at
    most ``max_distance`` apart. A weak match is reported only if it is linked and not inside a strong span.

    Texts are scanned without truncation; null and empty texts have no spans. Rows with a null or duplicate
    ID get the spans of their own text. An existing ``spans`` column is replaced. Empty input gives empty output.
    """
    spans_col = unique_column_name(docs_df, "spans")
    return (
        _with_spans(docs_df, doc_id, text, detectors, max_distance, spans_col)
        .withColumn("spans", F.col(spans_col))
        .drop(spans_col)
    )


def redact_secrets(
    docs_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
    mask: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace the spans found by ``scan_secrets`` with ``mask``, merging overlapping spans.

    If ``length`` names a column, it is updated to the code point count of each redacted text. All other
    values are unchanged.
    """
    spans_col = unique_column_name(docs_df, "spans")
    scanned_df = _with_spans(docs_df, doc_id, text, detectors, max_distance, spans_col)
    spans = F.col(spans_col)
    is_clean = F.size(spans) == 0
    redacted_df = scanned_df.withColumn(
        text,
        F.when(is_clean, F.col(text)).otherwise(
            _mask_spans(to_valid_utf8(text), spans, mask)
        ),
    )
    if length:
        redacted_df = redacted_df.withColumn(
            length, F.when(is_clean, F.col(length)).otherwise(F.length(text))
        )
    return redacted_df.drop(spans_col)


def _with_spans(
    docs_df: DataFrame,
    doc_id: str,
    text: str,
    detectors: Sequence[Detector],
    max_distance: int,
    spans_col: str,
) -> DataFrame:
    """Add the detected spans as ``spans_col``.

    Only rows that pass a Bloom filter of the documents with findings are shuffled for the join.
    """
    if max_distance < 1:
        raise ValueError(f"the reach must be positive, not {max_distance}")
    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key_col, document_key(doc_id, text))
    candidates_df = materialize(
        _find_candidates(
            keyed_df.select(F.col(key_col).alias("key"), F.col(text).alias("text")),
            detectors,
        ),
        "secret-parts",
    )
    span = F.struct("kind", "start", "end", "linked").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", span)))
    reported_df = _with_links(candidates_df, max_distance).where(
        "linked OR NOT is_weak"
    )
    findings_df = materialize(
        reported_df.groupBy("key").agg(sorted_spans["span"]).toDF(key_col, spans_col),
        "secret-findings",
    )
    bloom_hits_df, clean_df = split_by_membership(keyed_df, findings_df, key_col)
    joined_df = clean_df.unionByName(
        skewed_lookup(bloom_hits_df, findings_df, key_col, origin=keyed_df),
        allowMissingColumns=True,
    )
    return joined_df.withColumn(
        spans_col, F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    ).drop(key_col)


def _find_candidates(texts_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate match with its offsets and ``scope``.

    Texts with neither a secret nor a strong match are skipped, since they cannot produce a finding.
    """
    trigger_detectors = [
        detector
        for detector in detectors
        if detector.role == SECRET or not detector.is_weak
    ]
    ranked_detectors = list(enumerate([*detectors, _SCOPE_BOUNDARY]))
    matches_df = (
        texts_df.where(_has_match(trigger_detectors))
        .withColumn("text", to_valid_utf8("text"))
        .withColumns(
            {
                f"matched_{rank}": _extract_matches(detector)
                for rank, detector in ranked_detectors
            }
        )
        .select(
            "key",
            F.inline(
                F.concat(
                    *(
                        _match_lengths_and_gaps(
                            detector, rank, F.col(f"matched_{rank}")
                        )
                        for rank, detector in ranked_detectors
                    )
                )
            ),
        )
        .distinct()
    )
    detector_window = Window.partitionBy("key", "rank").orderBy("number")
    document_window = Window.partitionBy("key").orderBy("start", "is_weak", "rank")
    max_strong_end = F.max(F.when(~F.col("is_weak"), F.col("end")).otherwise(0)).over(
        document_window
    )
    return (
        matches_df.repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(detector_window))
        .where("is_confirmed")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {
                "scope": F.count_if(F.col("role") == BOUNDARY).over(document_window),
                "strong_until": max_strong_end,
            }
        )
        .where(
            (F.col("role") != BOUNDARY)
            & ~(F.col("is_weak") & (F.col("end") <= F.col("strong_until")))
        )
        .select(
            "key",
            "scope",
            "kind",
            "rank",
            "is_weak",
            (F.col("role") == SECRET).alias("is_secret"),
            "start",
            "end",
        )
    )


def _has_match(detectors: Sequence[Detector]) -> Column:
    """Return whether any of the ``detectors`` matches.

    Each distinct prefilter runs once on the raw text, so most texts skip UTF-8 repair.
    """
    any_match = F.lit(False)
    for prefilter in dict.fromkeys(detector.cue for detector in detectors):
        combined_pattern = "|".join(
            f"(?:{detector.pattern})"
            for detector in detectors
            if detector.cue == prefilter
        )
        any_match |= prefilter.is_in(F.col("text")) & to_valid_utf8("text").rlike(
            combined_pattern
        )
    return any_match


def _extract_matches(detector: Detector) -> Column:
    """Return the substrings that match the detector's pattern."""
    text = F.col("text")
    return F.when(
        detector.cue.is_in(text), F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    ).otherwise(F.array())


def _match_lengths_and_gaps(detector: Detector, rank: int, matches: Column) -> Column:
    """Return each match's ``length`` and preceding ``gap``, whose running sum gives the offsets."""
    gaps = F.when(F.size(matches) > 0, F.split("text", detector.pattern)).otherwise(
        F.array()
    )
    pairs = F.filter(
        F.arrays_zip(matches.alias("match"), gaps.alias("gap")),
        lambda pair: pair["match"].isNotNull(),
    )
    return F.transform(
        pairs,
        lambda pair, index: F.struct(
            F.lit(detector.name).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.is_weak).alias("is_weak"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            pair["match"].rlike(detector.confirmed_by).alias("is_confirmed"),
        ),
    )


def _with_links(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Add the ``linked`` flag.

    The range join runs as an equi-join on bins of width ``max_distance``, each of which holds few candidates.
    """

    def explode_bins(*offsets: Column) -> DataFrame:
        bins = F.array_distinct(
            F.array(*(F.floor(offset / max_distance) for offset in offsets))
        )
        return candidates_df.withColumn("cell", F.explode(bins))

    start, end = F.col("start"), F.col("end")
    left_df = explode_bins(start - max_distance, start, end, end + max_distance)
    right_df = explode_bins(start, end).select(
        "key", "scope", "cell", F.struct("is_secret", "start", "end").alias("other")
    )
    gap = F.greatest(F.col("other.start") - end, start - F.col("other.end"))
    links_df = left_df.join(right_df, ["key", "scope", "cell"]).where(
        (F.col("is_secret") != F.col("other.is_secret")) & gap.between(0, max_distance)
    )
    flagged_df = candidates_df.withColumn("linked", F.lit(False)).union(
        links_df.select(*candidates_df.columns, F.lit(True))
    )
    return flagged_df.groupBy(*candidates_df.columns).agg(
        F.bool_or("linked").alias("linked")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the segments of ``text`` outside all ``spans``, using ``mask`` as the separator.

    With starts and ends sorted independently, a segment is unmasked exactly when an end precedes the next start.
    Segments are sliced from fixed-size blocks, since seeking to a code point is linear in its offset.
    """
    segment_starts = F.array_prepend(
        F.sort_array(spans["end"]), F.lit(0).cast("long")
    ).alias("from")
    segment_ends = F.array_append(spans["start"], F.length(text).cast("long")).alias(
        "to"
    )
    segments = F.filter(
        F.arrays_zip(segment_starts, segment_ends),
        lambda segment: segment["from"] <= segment["to"],
    )

    def extract_segment(blocks: Column, segment: Column) -> Column:
        size = segment["to"] - segment["from"]
        covering_blocks = F.slice(
            blocks,
            (segment["from"] / _BLOCK_SIZE).cast("int") + 1,
            (size / _BLOCK_SIZE).cast("int") + 2,
        )
        return F.substring(
            F.array_join(covering_blocks, ""), segment["from"] % _BLOCK_SIZE + 1, size
        )

    def join_segments(blocks: Column) -> Column:
        return F.array_join(
            F.transform(segments, lambda segment: extract_segment(blocks, segment)),
            mask,
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)),
        join_segments,
    )[0]

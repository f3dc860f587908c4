"""Allow or block pages using site-level rules and a blocklist of individual URLs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import urls
from ledgerloom.llm.bloom import MAX_BLOCKS, split_by_membership
from ledgerloom.llm.columns import with_struct_fields
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def evaluate_url_rules(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``canonical_url``, ``listed``, ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist_df``, which may be of any size.
    A Bloom filter of the blocklist rules out most pages without a shuffle. Only its hits are hash joined
    with the blocklist, which removes the false positives.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed.
    Duplicates and nulls in the blocklist are ignored. Duplicate pages are preserved, existing columns with
    the output names are replaced, and empty input gives empty output.
    """
    blocked_urls_df = _with_canonical_url(blocklist_df.select(url), url).select(
        "canonical_url"
    )
    blocked_urls_df = materialize(blocked_urls_df.dropna().distinct(), "listed-urls")
    canonical_df = _with_canonical_url(pages_df.drop("listed"), url)
    bloom_hits_df, unlisted_df = split_by_membership(
        canonical_df, blocked_urls_df, "canonical_url", max_blocks
    )
    lookup_df = blocked_urls_df.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined_df = skewed_lookup(
        bloom_hits_df, lookup_df, "canonical_url", origin=canonical_df
    )
    flagged_df = unlisted_df.unionByName(
        joined_df, allowMissingColumns=True
    ).withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "host": urls.host(url),
            "path": urls.path(url),
        }
    )
    return with_struct_fields(flagged_df, _resolve_verdict(rules))


def _with_canonical_url(df: DataFrame, url: str) -> DataFrame:
    """Add ``canonical_url`` via a generator so it is computed once; Spark would inline a plain column into every filter."""
    return df.withColumn(
        "canonical_url", F.explode(F.array(urls.canonicalize_url(url)))
    )


def _resolve_verdict(rules: Sequence[UrlRule]) -> Column:
    def build_result(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_results = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_result(rule.name, F.lit(rule.verdict)),
        )
        for rule in rules_by_precedence
    ]
    return F.coalesce(
        *rule_results,
        build_result(None, F.when(F.col("listed"), BLOCK).otherwise(ALLOW)),
    )

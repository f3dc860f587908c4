"""URL parsing and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = r"(?i)^(utm_\w*|fbclid|gclid|msclkid|ref)(=|$)"


def host(url: Column | str) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Return the normalized host, path and query, or null if there is no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, dot segments, redundant
    slashes, unnecessary percent-encoding and a trailing ``index.html``. The remaining parameters are sorted.
    """
    normalized_host = F.regexp_replace(
        host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )
    normalized_path = F.regexp_replace(
        _remove_dot_segments(_normalize_percent_encoding(path(url))),
        r"(^|/)index\.html?\z",
        "",
    )
    params = F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS)
    )
    query = F.array_join(F.sort_array(filtered_params), "&")
    return F.when(
        normalized_host != "",
        F.rtrim(
            F.concat(normalized_host, F.lit("/"), normalized_path, F.lit("?"), query),
            F.lit("?"),
        ),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _remove_dot_segments(raw_path: Column) -> Column:
    """Remove empty and dot segments. Scanning right to left, each ``..`` also removes the next regular segment."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        is_parent_ref = segment == ".."
        pending_skips = F.when(is_parent_ref, acc["ups"] + 1).otherwise(
            F.greatest(acc["ups"] - 1, F.lit(0))
        )
        suffix = F.when(is_parent_ref | (acc["ups"] > 0), acc["rest"]).otherwise(
            F.concat(F.lit("/"), segment, acc["rest"])
        )
        return F.struct(pending_skips.alias("ups"), suffix.alias("rest"))

    segments = F.filter(F.split(raw_path, "/"), lambda segment: ~segment.isin("", "."))
    final_state = F.aggregate(
        F.reverse(segments),
        F.struct(F.lit(0).alias("ups"), F.lit("").alias("rest")),
        merge_segment,
    )
    resolved_path = F.ltrim(final_state["rest"], F.lit("/"))
    return F.when(F.array_contains(segments, ".."), resolved_path).otherwise(
        F.array_join(segments, "/")
    )


def _normalize_percent_encoding(url_part: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_token(token: Column) -> Column:
        character = F.char(F.conv(F.substring(token, 2, 2), 16, 10).cast("int"))
        decoded = F.when(character.rlike(r"[A-Za-z0-9._~-]"), character).otherwise(
            F.upper(token)
        )
        return F.when(
            token.startswith("%") & (F.length(token) == 3), decoded
        ).otherwise(token)

    tokens = F.regexp_extract_all(url_part, F.lit("%[0-9A-Fa-f]{2}|%|[^%]+"), 0)
    return F.array_join(F.transform(tokens, normalize_token), "")

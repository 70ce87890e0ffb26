"""Normalize equivalent URLs to a canonical form (RFC 3986, section 6)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablearn.llm.corpus import let

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

_URL_PATTERN = (
    r"^[\s<]*([A-Za-z][\w+.-]*://)(?:[^/?#]*@)?([^/?#>\s]*)([^?#>\s]*)\??([^#>\s]*)"
)
_DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
# Hex codes of letters, digits, "-", ".", "_" and "~", which do not need percent-encoding.
_UNRESERVED = r"(?i)^(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of the URL, or null if it is not absolute.

    Lowercases the scheme and host, and removes credentials, default ports, fragments, dot segments
    and tracking parameters. Percent-encoded unreserved characters are decoded, and the remaining
    query parameters are sorted.
    """

    def normalize_components(decoded_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(decoded_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        origin = F.regexp_replace(F.lower(F.concat(scheme, host)), r"\.(?=:|$)|:$", "")
        origin = F.regexp_replace(origin, _DEFAULT_PORT, "$1$2")
        return F.when(
            scheme != "",
            F.concat_ws(
                "?", F.concat(origin, _normalize_path(path)), _normalize_query(query)
            ),
        )

    return let(_normalize_percent_encoding(url), normalize_components)


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .otherwise(F.concat(F.lit("%"), F.upper(hex_code), rest))
        )

    return F.array_join(F.transform(F.split(url, "%"), normalize_escape), "")


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    raw_segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    segments = F.aggregate(
        raw_segments, F.array().cast("array<string>"), resolve_segment
    )
    return F.concat(F.lit("/"), F.array_join(segments, "/"))


def _normalize_query(query: Column) -> Column:
    params = F.array_remove(F.split(query, "&"), "")
    filtered_params = F.filter(params, lambda param: ~param.rlike(TRACKING_PARAMETER))
    return let(
        F.array_join(F.sort_array(filtered_params), "&"),
        lambda text: F.when(text != "", text),
    )

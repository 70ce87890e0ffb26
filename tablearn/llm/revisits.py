"""Resolve WARC revisit records, which omit the payload because the server returned "not modified".

Each revisit is as-of joined to the latest earlier full response for its canonical URL. If their
validators match, it gets that response's payload and headers, with the headers updated as a cache
would (RFC 9111, sections 3.2 and 4.3.4). Only headers are sorted; payloads are shuffled once.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablearn.llm.corpus import let
from tablearn.llm.urls import canonicalize_url
from tablearn.llm.warc import header, parse_record
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import materialize

# Hop-by-hop headers and headers describing the stored payload. A revisit must not overwrite these.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_NOT_MODIFIED = "/revisit/server-not-modified"
# The capture struct starts with its sort fields, so max() returns the latest capture.
_SORT_FIELDS = ("url", "captured_at", "is_response", "record_id", "key")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each not-modified revisit in the binary column ``record``.

    Each row has ``record_id``, ``url``, ``captured_at``, the ``response_id`` and
    ``response_captured_at`` of the response it was validated against, and an ``outcome``:

    - ``resolved``: at least one validator matches and none conflicts, or neither record has any.
      ``headers`` and ``payload`` are populated only for this outcome.
    - ``etag_differs``, ``last_modified_differs``, ``digest_differs``, ``refers_to_differs``,
      ``refers_to_date_differs`` (compared in whole seconds).
    - ``unverified``: the records have validators, but none in common. Digests are comparable only
      if they use the same algorithm and encoding.
    - ``no_response``: there is no earlier full response, or the revisit has no valid URL or date.

    A full response has status 200 and is not truncated. It must be strictly earlier than the
    revisit; timestamp ties between responses go to the greatest record id. Revisits are not
    deduplicated. Null or malformed records, other record types and other columns are ignored.
    """
    parsed = records.select(
        F.sha1("record").alias("key"), F.explode(F.array(parse_record(F.col("record"))))
    ).select("key", "col.*")
    classified = materialize(
        _classify_revisits(_with_latest_response(_select_captures(parsed)))
    )
    payloads = parsed.where(F.col("status") == 200).select("key", "payload")
    dedup_aggs = [F.first("payload").alias("payload")]
    resolved = salted_join(
        classified.where("key IS NOT NULL"), payloads, ["key"], merge=dedup_aggs
    )
    return resolved.unionByName(
        classified.where("key IS NULL"), allowMissingColumns=True
    ).drop("key")


def _select_captures(parsed: DataFrame) -> DataFrame:
    """Select the metadata of full responses and revisits, dropping their payloads."""
    warc, http = F.col("warc"), F.col("http")
    record_type = F.lower(header(warc, "WARC-Type"))
    is_complete = F.col("payload").isNotNull() & header(warc, "WARC-Truncated").isNull()
    is_full_response = (
        (record_type == "response") & (F.col("status") == 200) & is_complete
    )
    is_revisit = (record_type == "revisit") & header(warc, "WARC-Profile").contains(
        _NOT_MODIFIED
    )
    etag = F.coalesce(header(http, "ETag"), header(warc, "WARC-Etag"))
    capture = F.struct(
        canonicalize_url(header(warc, "WARC-Target-URI")).alias("url"),
        header(warc, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        (record_type == "response").alias("is_response"),
        header(warc, "WARC-Record-ID").alias("record_id"),
        "key",
        # Normalise the ETag: its weak and strong forms identify the same content.
        F.regexp_replace(etag, r'^W/|"', "").alias("etag"),
        header(http, "Last-Modified").alias("last_modified"),
        F.translate(F.lower(header(warc, "WARC-Payload-Digest")), "-=", "").alias(
            "digest"
        ),
        header(warc, "WARC-Refers-To").alias("refers_to"),
        header(warc, "WARC-Refers-To-Date")
        .try_cast("timestamp")
        .alias("refers_to_date"),
        "http",
    )
    return parsed.where(is_full_response | is_revisit).select(capture.alias("capture"))


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Pair each revisit's ``capture`` with the latest earlier ``response`` for its URL, or null.

    Captures are range-partitioned by URL and time, so a skewed URL can span many partitions. Each
    partition is seeded with the last response of the preceding ones, using one row per partition.
    """
    sort_cols = [f"capture.{name}" for name in _SORT_FIELDS]
    numbered = materialize(
        captures.withColumn("serial", F.monotonically_increasing_id())
    )
    by_range = numbered.repartitionByRange(*sort_cols, "serial")
    partitioned = materialize(by_range.withColumn("slice", F.spark_partition_id()))
    response = F.when(F.col("capture.is_response"), F.col("capture"))

    prior_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_responses = partitioned.groupBy("slice").agg(F.max(response).alias("last"))
    carryover = last_responses.select(
        "slice", F.max("last").over(prior_partitions).alias("carried")
    )

    fill_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.coalesce("latest", "carried")
    is_match = (latest["url"] == F.col("capture.url")) & latest[
        "captured_at"
    ].isNotNull()
    return (
        partitioned.withColumn(
            "latest", F.last(response, ignorenulls=True).over(fill_window)
        )
        .where(~F.col("capture.is_response"))
        .join(F.broadcast(carryover), "slice")
        .select("capture", F.when(is_match, latest).alias("response"))
    )


def _classify_revisits(pairs: DataFrame) -> DataFrame:
    """Compare validators and build the output columns, plus the payload join ``key`` if resolved."""
    revisit = F.col("capture")
    response = F.col("response")
    validators = {
        name: (revisit[name], response[name]) for name in ("etag", "last_modified")
    }
    is_comparable = _digest_format(revisit["digest"]) == _digest_format(
        response["digest"]
    )
    validators["digest"] = (
        F.when(is_comparable, revisit["digest"]),
        response["digest"],
    )
    validators["refers_to"] = (revisit["refers_to"], response["record_id"])
    dates = (revisit["refers_to_date"], response["captured_at"])
    validators["refers_to_date"] = tuple(map(F.unix_seconds, dates))
    outcome = F.when(response.isNull(), "no_response")
    for name, (expected, stored) in validators.items():
        outcome = outcome.when(expected != stored, f"{name}_differs")
    any_match = reduce(
        operator.or_, (expected == stored for expected, stored in validators.values())
    )
    no_validators = F.coalesce(
        *validators["etag"], *validators["last_modified"], revisit["digest"]
    ).isNull()
    outcome = outcome.when(any_match | no_validators, "resolved").otherwise(
        "unverified"
    )

    is_resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        F.when(is_resolved, response["key"]).alias("key"),
        "capture.record_id",
        "capture.url",
        "capture.captured_at",
        response["record_id"].alias("response_id"),
        response["captured_at"].alias("response_captured_at"),
        "outcome",
        F.when(is_resolved, _merge_headers(response["http"], revisit["http"])).alias(
            "headers"
        ),
    )


def _digest_format(digest: Column) -> Column:
    """Return the digest's algorithm and length. The length distinguishes hex from base32."""
    return F.concat_ws(":", F.substring_index(digest, ":", 1), F.length(digest))


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the incoming headers into the stored ones, skipping fixed and hop-by-hop headers."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            headers, lambda field: ~F.array_contains(names, F.lower(field["name"]))
        )

    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda field: F.lower(field["name"]))
        return F.concat(
            let(names, lambda replaced: drop_headers(stored, replaced)), updates
        )

    hop_by_hop = F.split(
        F.lower(F.coalesce(header(incoming, "Connection"), F.lit(""))), r"[\s,]+"
    )
    excluded = F.concat(F.lit(list(FIXED_HEADERS)), hop_by_hop)
    return let(
        let(excluded, lambda names: drop_headers(incoming, names)), apply_updates
    )

"""Resolve "not modified" revisit records to their original content.

When a server responds to a crawler with 304, the archive stores only the response headers. The payload
is taken from the latest prior full response for the URL, provided that the validators match. Validation
and header updates follow the HTTP caching rules (RFC 9111, sections 4.3.4 and 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    last,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from loadstone.llm.urls import canonical_url
from loadstone.llm.warc import get_header_value
from loadstone.operators.skew import (
    SPLIT_COLUMN,
    cut_hot_keys,
    hide_partitioning,
    summarize_splits,
)
from loadstone.storage.scratch import materialize

RESOLVED = "resolved"
MISMATCH = "mismatch"
UNVERIFIED = "unverified"
NO_RESPONSE = "no_response"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_FULL_STATUSES = (200, 203)

# A 304 updates neither hop-by-hop headers nor headers that describe the stored body.
_CONNECTION_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]
_BODY_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``, including duplicates.

    The columns are ``record_id``, ``target_uri``, ``canonical_url``, ``captured_at``, ``outcome``,
    the ``response_id`` and ``response_captured_at`` of the latest strictly earlier full response, and
    ``http_status``, ``http_headers`` and ``payload`` of the restored response. The outcome is

    - ``no_response`` if there is no such response, or the revisit has no valid URL or timestamp;
    - ``mismatch`` if the revisit's ETag (falling back to Last-Modified), payload digest or
      referenced record id does not match that response;
    - ``unverified`` if the revisit has none of these to compare;
    - ``resolved`` otherwise. The last three columns are null for all other outcomes.

    Truncated responses do not count as full. Ties on capture time are broken by the highest record id.
    The records are materialized once, and the as-of join uses only their URLs and timestamps.
    """
    is_response = col("warc_type").eqNullSafe("response")
    is_full = (
        is_response
        & col("http_status").isin(*_FULL_STATUSES)
        & ~col("is_truncated").eqNullSafe(True)
    )
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    # Adding row ids first also blocks predicate pushdown, which would parse each record several times.
    with_row_ids = records.withColumn("row", monotonically_increasing_id())
    captures = materialize(
        with_row_ids.filter(is_full | is_revisit).select(
            "row",
            is_response.alias("is_response"),
            canonical_url(col("target_uri")).alias("canonical_url"),
            get_header_value(col("http_headers"), "ETag").alias("etag"),
            get_header_value(col("http_headers"), "Last-Modified").alias(
                "last_modified"
            ),
            *("record_id", "target_uri", "captured_at", "refers_to", "payload_digest"),
            *("http_status", "http_headers", "payload"),
        ),
        compression="zstd",
    )
    revisits = (
        captures.filter("NOT is_response")
        .drop("payload")
        .join(_find_latest_prior_response(captures), "row", "left")
    )
    # Unmatched revisits join on their own row id, which matches nothing. Null join keys would skew into one task.
    keyed_revisits = revisits.select(
        coalesce("response_row", "row").alias("row"), struct("*").alias("revisit")
    )
    responses = captures.filter("is_response").select(
        "row", struct("*").alias("response")
    )
    revisit = col("revisit")
    response = col("response")
    is_resolved = col("outcome") == RESOLVED
    return (
        hide_partitioning(keyed_revisits)
        .join(responses, "row", "left")
        .withColumn("outcome", _classify_revisit(revisit, response))
        .select(
            *(
                f"revisit.{name}"
                for name in ("record_id", "target_uri", "canonical_url", "captured_at")
            ),
            "outcome",
            response["record_id"].alias("response_id"),
            response["captured_at"].alias("response_captured_at"),
            when(is_resolved, response["http_status"]).alias("http_status"),
            when(
                is_resolved,
                merge_headers(response["http_headers"], revisit["http_headers"]),
            ).alias("http_headers"),
            when(is_resolved, response["payload"]).alias("payload"),
        )
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Merge the updatable headers of a 304 response into ``stored``, replacing all headers with the same names."""

    def lower_name(header: Column) -> Column:
        return lower(header["name"])

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            coalesce(headers, array()),
            lambda header: ~array_contains(names, lower_name(header)),
        )

    connection_options = split(
        lower(coalesce(get_header_value(incoming, "Connection"), lit(""))), r"\s*,\s*"
    )
    updates = drop_headers(
        incoming, concat(lit(_CONNECTION_HEADERS + _BODY_HEADERS), connection_options)
    )
    return concat(drop_headers(stored, transform(updates, lower_name)), updates)


def _classify_revisit(revisit: Column, response: Column) -> Column:
    def strip_weak_prefix(etag: Column) -> Column:
        return regexp_replace(etag, "^W/", "")

    etag = revisit["etag"]
    last_modified = revisit["last_modified"]
    validator_matches = (
        when(
            etag.startswith("W/"),
            strip_weak_prefix(etag).eqNullSafe(strip_weak_prefix(response["etag"])),
        )
        .when(etag.isNotNull(), etag.eqNullSafe(response["etag"]))
        .when(
            last_modified.isNotNull(),
            last_modified.eqNullSafe(response["last_modified"]),
        )
    )
    # least() skips nulls: the result is false if any check fails, and null only if nothing can be compared.
    all_match = least(
        validator_matches,
        revisit["payload_digest"] == response["payload_digest"],
        revisit["refers_to"] == response["record_id"],
    )
    outcome = when(all_match, RESOLVED).when(~all_match, MISMATCH).otherwise(UNVERIFIED)
    return when(response.isNull(), NO_RESPONSE).otherwise(outcome)


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Return each revisit's ``row`` and the ``response_row`` of the latest prior response for its URL.

    Revisits sort before responses with the same timestamp. To limit skew, the timeline of a hot URL
    is divided into splits, and the last response from earlier splits is carried forward into each.
    """
    keys = ["canonical_url"]
    sort_cols = ["time", "is_response", "record_id", "row"]
    events = captures.withColumn("time", unix_micros("captured_at")).select(
        *keys, *sort_cols
    )
    events = events.dropna(subset=[*keys, "time"])
    timeline = cut_hot_keys(events, keys, sort_cols).withColumn(
        "response", when(col("is_response"), struct(*sort_cols))
    )
    preceding = (Window.unboundedPreceding, -1)
    split_summaries = summarize_splits(
        timeline,
        keys,
        {"last": F.max("response")},
        lambda splits, window: splits.withColumn(
            "inherited", F.max("last").over(window.rowsBetween(*preceding))
        ),
    )
    split_window = (
        Window.partitionBy(*keys, SPLIT_COLUMN)
        .orderBy(*sort_cols)
        .rowsBetween(*preceding)
    )
    return (
        timeline.withColumn(
            "latest", last("response.row", ignorenulls=True).over(split_window)
        )
        .filter("NOT is_response")
        .join(split_summaries, [*keys, SPLIT_COLUMN], "left")
        .select("row", coalesce("latest", "inherited.row").alias("response_row"))
    )

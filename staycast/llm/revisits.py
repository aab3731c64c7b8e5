"""Reconstruct full responses from a crawl's "not modified" revisit records.

A revisit record contains only the headers of a 304 response. An as-of join finds the latest earlier
full response for its canonical URL. If their validators match, the revisit gets that response's
payload and headers, updated according to HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from staycast.llm.urls import canonical_url
from staycast.operators.relational import (
    first_row_per_group,
    null_safe_join,
    with_running_totals,
)
from staycast.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"

# Headers that a 304 must not update, as they describe the stored payload or a single connection.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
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


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `warc.WARC_RECORD_SCHEMA` records.

    The `resolution` column is one of:

    - `resolved`: `refers_to` and `original_date` identify the response; `http_status`, the merged
      `http_headers` and `payload` are populated.
    - `validator_mismatch`: the ETags differ or, as a fallback, the Last-Modified dates do. The page
      changed in between, so no older response is tried.
    - `no_validator`: validators are present, but the records have no validator type in common.
    - `no_response`: there is no strictly earlier, untruncated response with status 200, or the
      revisit has no date or no valid URL.

    Unresolved revisits have a null status and payload and keep their own headers. Timestamp ties
    between responses go to the greatest `record_id`. Duplicate responses count once, while
    duplicate revisits each produce a row. Null headers and payloads are treated as empty. Other
    records and columns are ignored.
    """
    record_type = lower("warc_type")
    is_full_response = (
        (record_type == "response")
        & (col("http_status") == 200)
        & col("truncated").isNull()
    )
    is_revisit = (record_type == "revisit") & col("profile").endswith(
        "/revisit/server-not-modified"
    )
    headers = coalesce(
        F.filter("http_headers", lambda h: h["name"].isNotNull()), array()
    )
    # Record ids should be unique; the content hash guards against join fan-out when they are not.
    content_hash = xxhash64("target_uri", "warc_date", "http_headers", "payload")
    key = struct("record_id", content_hash.alias("content")).alias("key")

    events = records.filter(is_full_response | is_revisit).select(
        key,
        canonical_url(col("target_uri")).alias("canonical_url"),
        "warc_date",
        (record_type == "response").cast("int").alias("responses"),
        when(is_revisit, struct("target_uri", headers.alias("headers"))).alias(
            "revisit"
        ),
    )
    responses = records.filter(is_full_response).select(
        key.alias("original"),
        col("warc_date").alias("original_date"),
        headers.alias("stored"),
        coalesce("payload", lit(b"")).alias("payload"),
    )
    events = materialize(events)
    # Deduplicate responses only when needed, to avoid shuffling the payloads a second time.
    key_counts = events.filter(col("responses") == 1).groupBy("key").count()
    if key_counts.filter(col("count") > 1).count():
        responses = first_row_per_group(responses, ["original"], ["original_date"])
    # Unmatched revisits join on their own key, which matches nothing and avoids null-key skew.
    revisits = _join_responses_as_of(events).withColumn(
        "original", coalesce("original", "key")
    )
    # Force a sort-merge join: Spark estimates the size of records read from files from the list of
    # file names, and would otherwise broadcast them.
    return _rebuild_responses(
        null_safe_join(revisits, responses.hint("merge"), ["original"])
    )


def _join_responses_as_of(events: DataFrame) -> DataFrame:
    """Add `original` to each revisit: the key of the latest earlier response for its URL.

    A running count of responses per URL is computed in sorted blocks, so no URL's history has to
    fit in one task. Each revisit joins to the response with the same running count.
    """
    has_url_and_date = col("canonical_url").isNotNull() & col("warc_date").isNotNull()
    numbered = events.filter(has_url_and_date).withColumn(
        "row", monotonically_increasing_id()
    )
    order_cols = ["warc_date", "responses", "key", "row"]
    running_counts = with_running_totals(
        numbered, ["canonical_url"], order_cols, ["responses"]
    )
    is_response = col("responses") == 1
    join_keys = ["canonical_url", "running_responses"]
    originals = running_counts.filter(is_response).select(
        *join_keys, col("key").alias("original")
    )
    joined = null_safe_join(running_counts.filter(~is_response), originals, join_keys)
    return joined.unionByName(
        events.filter(~has_url_and_date & ~is_response), allowMissingColumns=True
    )


def _rebuild_responses(joined: DataFrame) -> DataFrame:
    stored_headers = col("stored")
    new_headers = col("revisit.headers")
    resolution = when(stored_headers.isNull(), "no_response").otherwise(
        _check_validators(stored_headers, new_headers)
    )
    is_resolved = col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        "key.record_id",
        "revisit.target_uri",
        "canonical_url",
        "warc_date",
        "resolution",
        when(stored_headers.isNotNull(), col("original.record_id")).alias("refers_to"),
        "original_date",
        when(is_resolved, 200).alias("http_status"),
        when(is_resolved, _merge_headers(stored_headers, new_headers))
        .otherwise(new_headers)
        .alias("http_headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _check_validators(stored_headers: Column, new_headers: Column) -> Column:
    """Compare ETags, falling back to Last-Modified, and return the resolution.

    A strong ETag on the revisit matches only the same strong ETag; a weak one matches either form.
    """
    old_etag, new_etag, old_date, new_date = (
        trim(get(_get_header_values(headers, name), 0))
        for name in ("etag", "last-modified")
        for headers in (stored_headers, new_headers)
    )
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    all_missing = when(coalesce(old_etag, new_etag, old_date, new_date).isNull(), True)
    is_match = coalesce(etags_match, new_date == old_date, all_missing)
    return (
        when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert updatable new headers into the stored ones, replacing all values of the same name."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(new_headers, "connection"), ",")), r"[\s,]+"
    )

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*_NON_UPDATABLE_HEADERS) & ~array_contains(hop_by_hop, name)

    def is_replaced(header: Column) -> Column:
        has_new_value = exists(
            new_headers, lambda h: lower(h["name"]) == lower(header["name"])
        )
        return has_new_value & is_updatable(header)

    return concat(
        F.filter(stored_headers, lambda h: ~is_replaced(h)),
        F.filter(new_headers, is_updatable),
    )

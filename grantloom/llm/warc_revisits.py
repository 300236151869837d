"""Resolve "not modified" revisit records in a web archive (WARC, ISO 28500) into full responses.

When a server returns 304, a crawler stores only the new headers. The payload comes from the latest earlier full
response for the same URL, provided that the validators match (RFC 9111, section 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from grantloom.llm.tables import flag_duplicate_candidates
from grantloom.operators.frames import case_when, with_columns_evaluated_once
from grantloom.operators.joins import partitioned_lookup_join
from grantloom.operators.ordered import running_max, with_running_aggregates
from grantloom.storage.scratch import materialize, materialize_measuring

# Headers that a 304 response may update (RFC 9110, section 15.4.5), plus Age.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Tracking query parameters, which do not affect the returned content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
# Percent-encoded letters, digits, "-", ".", "_" and "~", which are equivalent to their decoded forms (RFC 3986).
UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"
LINE_END = "\r\n"
# Length of the SHA-256 prefix used as the record key.
KEY_BYTES = 16
# Bytes of records per task when joining payloads to revisits.
TASK_BYTES = 32 << 20


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit, given complete WARC records in the binary column ``record``.

    Each revisit is matched to the latest strictly earlier, non-truncated 200 response for its URL, with ties broken by
    the greatest ID. The output columns are ``record_id``, ``canonical_url``, ``date``, ``outcome``, ``response_id``,
    ``response_date``, ``headers`` and ``payload``. The outcome is one of:

    - ``resolved``: the validators match. The row has the response's payload and headers, with ``updatable_headers``
      overwritten by the revisit's values.
    - ``unvalidated``: as above, but the revisit has no validator to check.
    - ``validator_mismatch`` and ``no_earlier_response``: headers and payload are null.

    Records without a URL or a valid date never match. Duplicate records count once. Null and malformed records, other
    record types and profiles, and extra columns are ignored. Empty input produces an empty result.
    """
    sections = _split_record_sections(records)
    parsed = _extract_record_metadata(sections).filter("is_revisit OR is_full")
    metadata = parsed.groupBy(parsed.columns).agg(count("*").alias("copies"))
    metadata, metrics = materialize_measuring(
        metadata, n_bytes="coalesce(sum(n_bytes), 0)"
    )
    has_payload = col("outcome").isin("resolved", "unvalidated")
    revisits = materialize(
        _join_latest_response(metadata)
        .withColumn("outcome", _revisit_outcome())
        .select(
            "record_id",
            "canonical_url",
            "date",
            "outcome",
            col("response.record_id").alias("response_id"),
            col("response.date").alias("response_date"),
            when(has_payload, array("response.http_head", "http_head")).alias(
                "headers"
            ),
            # Revisits without a payload use their own key as the join key to avoid skew.
            when(has_payload, col("response.key")).otherwise(col("key")).alias("key"),
        )
    )
    payloads = _select_payloads(
        sections,
        revisits.filter(has_payload),
        metadata.filter("is_full AND copies > 1"),
    )
    stored_headers, revisit_headers = (
        _parse_headers(col("headers")[i]) for i in range(2)
    )
    num_tasks = metrics["n_bytes"] // TASK_BYTES + 1
    revisit = struct("record_id", "date", "headers")
    joined = partitioned_lookup_join(
        revisits, payloads, "key", num_tasks, revisit
    ).withColumn("fresh", revisit_headers)
    return joined.withColumn(
        "headers", _merge_headers(stored_headers, col("fresh"), updatable_headers)
    ).drop("key", "fresh")


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL the way web archives do for indexing.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment. Lowercases
    the host, normalizes percent-encoding, resolves ``.`` and ``..``, and sorts the query parameters. Non-HTTP(S) URLs
    are only trimmed, and empty ones become null.
    """
    trimmed = btrim(url, lit("<> \t"))
    normalized = when(
        trimmed.contains("%"), _normalize_percent_encoding(trimmed)
    ).otherwise(trimmed)
    scheme, authority, path, query = (
        regexp_extract(normalized, URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    path = when(normalized.contains("/."), _remove_dot_segments(path)).otherwise(path)
    default_port = when(lower(scheme) == "https", "443").otherwise("80")
    host = regexp_replace(
        lower(authority), concat(lit(r"^www\.|\.?(:|:"), default_port, lit(")?$")), ""
    )
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    canonical_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    canonical = concat_ws("?", concat(host, rtrim(path, lit("/"))), canonical_query)
    return when(authority != "", canonical).when(trimmed != "", trimmed)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        digits = substring(part, 2, 2)
        rest = substr(part, lit(4))
        decoded = when(
            part.rlike(UNRESERVED_ESCAPE_PATTERN),
            concat(unhex(digits).cast("string"), rest),
        )
        return decoded.when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(lit("%"), upper(digits), rest)
        )

    return array_join(
        transform(
            split(url, "(?=%)"), lambda part: coalesce(normalize_escape(part), part)
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    return array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )


def _split_record_sections(records: DataFrame) -> DataFrame:
    """Split records by byte offset into ``warc_head``, ``http_head`` and ``payload``; add ``key`` and ``n_bytes``."""

    def offset_after(name: str, separator_bytes: int) -> Column:
        return octet_length(name) + separator_bytes + 1

    raw_records = records.select(col("record").cast("binary").alias("record"))
    warc_head = substring_index(col("record").cast("string"), 2 * LINE_END, 1)
    content_length = coalesce(
        _extract_header_value("Content-Length").try_cast("int"), octet_length("record")
    )
    block = substring(
        "record", offset_after("warc_head", 2 * len(LINE_END)), content_length
    )
    blocks = with_columns_evaluated_once(
        raw_records, {"warc_head": warc_head}
    ).withColumn("block", block)
    # Some servers use LF instead of CRLF. Either way, two bytes separate the extracted headers from the payload.
    lines = concat(
        substring_index(col("block").cast("string"), f"\n{LINE_END}", 1), lit("\n")
    )
    return blocks.withColumn("http_head", substring_index(lines, "\n\n", 1)).select(
        unhex(substring(sha2("record", 256), 1, 2 * KEY_BYTES)).alias("key"),
        octet_length("record").alias("n_bytes"),
        "warc_head",
        make_valid_utf8("http_head").alias("http_head"),
        substr("block", offset_after("http_head", 2)).alias("payload"),
    )


def _select_payloads(
    sections: DataFrame, wanted: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return one payload per ``wanted`` response, possibly with Bloom filter false positives.

    Only payloads that may be in ``duplicates`` are shuffled for deduplication.
    """
    responses = sections.filter(_extract_header_value("WARC-Type") == "response")
    responses = with_columns_evaluated_once(
        responses.select("key", "payload"), {"key": col("key")}
    )
    flagged = flag_duplicate_candidates(
        responses, "xxhash64(key)", wanted.select(xxhash64("key"))
    )
    payloads = flagged.filter("is_suspect").drop("is_suspect")
    if duplicates.isEmpty():
        return payloads
    flagged = flag_duplicate_candidates(
        payloads, "xxhash64(key)", duplicates.select(xxhash64("key"))
    )
    return (
        flagged.filter("NOT is_suspect")
        .union(flagged.filter("is_suspect").dropDuplicates(["key"]))
        .drop("is_suspect")
    )


def _extract_header_value(name: str, head: str = "warc_head") -> Column:
    """Extract a field's value from a header block, or null if it is missing or empty."""
    return get(
        regexp_extract_all(head, lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*[^\s])")), 0
    )


def _parse_headers(head: Column) -> Column:
    """Parse an HTTP header block into name/value structs, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"),
            btrim(substr(line, length(name) + 2), lit(" \t")).alias("value"),
        )

    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\r\n:]+:[^\r\n]*)")), parse_line
    )


def _extract_record_metadata(sections: DataFrame) -> DataFrame:
    """Extract the fields needed to match records. HTTP headers stay unparsed because the raw string is much smaller."""
    warc_type = _extract_header_value("WARC-Type")
    status = regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
    fields = {
        "record_id": _extract_header_value("WARC-Record-ID"),
        "url": _extract_header_value("WARC-Target-URI"),
        "date": _extract_header_value("WARC-Date").try_cast("timestamp_ntz"),
        "is_revisit": (warc_type == "revisit")
        & _extract_header_value("WARC-Profile").endswith(
            "/revisit/server-not-modified"
        ),
        "is_full": (warc_type == "response")
        & (status == "200")
        & _extract_header_value("WARC-Truncated").isNull(),
        "refers_to": _extract_header_value("WARC-Refers-To"),
        "payload_digest": upper(_extract_header_value("WARC-Payload-Digest")),
    }
    parsed = with_columns_evaluated_once(sections, fields).select(
        "key", "n_bytes", "http_head", *fields
    )
    return parsed.withColumn("canonical_url", canonical_url(col("url"))).drop("url")


def _join_latest_response(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier ``response``, using a running maximum per URL ordered by date.

    A URL with many records is scanned by multiple tasks.
    """
    response = "struct(date, record_id, key, payload_digest, http_head)"
    candidate = f"if(is_full AND canonical_url IS NOT NULL AND date IS NOT NULL, {response}, NULL)"
    timeline = metadata.withColumn("is_full", expr("is_full <=> true")).drop(
        "is_revisit", "copies", "n_bytes"
    )
    scanned = with_running_aggregates(
        timeline,
        ["canonical_url"],
        ["date", "is_full", "key"],
        response=running_max(candidate),
    )
    return scanned.filter("NOT is_full")


def _revisit_outcome() -> Column:
    """Classify a revisit by comparing its validators with those of the matched response.

    ETags use weak comparison and take precedence over Last-Modified. A referenced record ID or a comparable payload
    digest must also match.
    """
    header_columns = ("http_head", "response.http_head")
    etag, stored_etag = (
        regexp_replace(_extract_header_value("ETag", head), "^W/", "")
        for head in header_columns
    )
    modified, stored_modified = (
        _extract_header_value("Last-Modified", head) for head in header_columns
    )
    headers_match = coalesce(etag == stored_etag, modified == stored_modified)
    same_algorithm = "substring_index(payload_digest, ':', 1) = substring_index(response.payload_digest, ':', 1)"
    digests_match = expr(
        f"if({same_algorithm}, payload_digest = response.payload_digest, NULL)"
    )
    validators_match = least(
        headers_match, digests_match, expr("refers_to = response.record_id")
    )
    return case_when(
        [
            (isnull("response"), "no_earlier_response"),
            (validators_match, "resolved"),
            (
                validators_match.isNull() & etag.isNull() & modified.isNull(),
                "unvalidated",
            ),
        ]
    ).otherwise("validator_mismatch")


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    updates = F.filter(
        revisit_headers,
        lambda h: lower(h["name"]).isin([name.lower() for name in updatable_headers]),
    )
    updated_names = transform(updates, lambda h: lower(h["name"]))
    return concat(
        F.filter(
            stored_headers, lambda h: ~array_contains(updated_names, lower(h["name"]))
        ),
        updates,
    )

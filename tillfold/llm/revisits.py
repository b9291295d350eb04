"""Resolve not-modified revisit records in a web crawl to their original responses.

A revisit has no payload. It resolves to the latest earlier full response for its URL, provided that
their validators match. Its headers are merged into the stored ones by HTTP caching rules (RFC 9111).
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small
from tillfold.operators.staging import stage_and_measure
from tillfold.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_TASK, limit

# Headers that a 304 must not update: those describing the stored payload, and hop-by-hop headers.
_FIXED_HEADERS = (
    "content-length",
    "content-type",
    "content-encoding",
    "content-range",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "te",
    "trailer",
    "upgrade",
    "proxy-connection",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
)
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|phpsessid|jsessionid)(=|$)"
)
_WEB_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
# Unreserved URL characters, which are equivalent to their percent-encoded forms (RFC 3986).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
# HTTP date formats (RFC 9110), each normalised to day, month, two-digit year and time.
_HTTP_DATE_PATTERNS = {
    r"^\w+, *0?(\d+)[ -](\w{3})[ -](?:\d\d)?(\d\d) ([\d:]{8}) GMT$": "$1 $2 $3 $4",
    r"^\w{3} (\w{3}) +0?(\d+) ([\d:]{8}) \d\d(\d\d)$": "$2 $1 $4 $3",
}
_BITS_PER_REVISIT = 16


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit or plain 304 response in the output of ``parse_warc``.

    Each row has ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``, the ``original_id`` and
    ``original_at`` of the latest strictly earlier untruncated 200 response, and an ``outcome``:

    - ``resolved``: the validators match, or neither side has any. The merged ``headers`` and the
      original's ``payload`` are populated only for this outcome.
    - ``validator_mismatch``: the server validated a different version from the one stored.
    - ``unverified``: at least one side has validators, but no validator type is present on both.
    - ``no_original``: there is no earlier response, or the revisit has no URL or timestamp.

    Timestamp ties between responses are broken by the largest ``record_id``. Duplicate revisits are
    preserved, and responses are deduplicated. Extra columns are ignored. Most payloads without a revisit
    are filtered out before the shuffle, and the history of a hot URL is split across tasks to limit skew.
    """
    keyed_records = records.select(
        "record_id",
        "record_type",
        "url",
        "fetched_at",
        "profile",
        "truncated",
        "status",
        "payload",
        F.coalesce("headers", F.array()).alias("headers"),
        canonical_url(F.col("url")).alias("canonical_url"),
        F.xxhash64("record_id", "fetched_at", "headers", "payload").alias("capture"),
    )
    is_full_response = F.expr(
        "record_type <=> 'response' AND status <=> 200 AND truncated IS NOT TRUE"
        " AND canonical_url IS NOT NULL AND fetched_at IS NOT NULL"
    )
    is_revisit = F.expr(
        "record_type IN ('response', 'revisit') AND status = 304"
        " OR record_type = 'revisit' AND endswith(profile, '/server-not-modified')"
    )
    fetches = keyed_records.filter(is_full_response | is_revisit).select(
        "record_id",
        "canonical_url",
        "fetched_at",
        F.when(is_full_response, F.col("capture")).alias("capture"),
        F.when(~is_full_response, F.struct("url", "headers")).alias("revisit"),
    )
    revisits, matched_count = stage_and_measure(
        _match_captures_as_of(fetches), F.count("capture")
    )
    skewed_captures = (
        revisits.filter("salt > 0")
        .groupBy("capture")
        .agg(F.max("salt").alias("last_salt"))
    )
    join_keys = ["canonical_url", "capture", "salt"]
    originals = (
        _prefilter_responses(
            keyed_records.filter(is_full_response), revisits, matched_count
        )
        .join(broadcast_if_small(skewed_captures), "capture", "left")
        .selectExpr(
            "canonical_url",
            "capture",
            "explode(sequence(0, coalesce(last_salt, 0))) AS salt",
            "record_id AS original_id",
            "fetched_at AS original_at",
            "headers AS stored",
            "payload",
        )
        .dropDuplicates(join_keys)
    )
    stored_headers = F.col("stored")
    revisit_headers = F.col("headers")
    is_resolved = F.col("outcome") == "resolved"
    return (
        revisits.join(originals, join_keys, "left")
        .withColumn("outcome", _revalidation_outcome(stored_headers, revisit_headers))
        .select(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "original_id",
            "original_at",
            "outcome",
            F.when(is_resolved, merge_headers(stored_headers, revisit_headers)).alias(
                "headers"
            ),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def canonical_url(url: Column) -> Column:
    """Canonicalise an HTTP(S) URL. Other URLs are only trimmed, and blank URLs become null.

    Strip the scheme, user info, ``www.``, default port, fragment and tracking parameters. Lowercase the
    host, default an empty path to ``/``, resolve ``.`` and ``..`` segments, and sort the query parameters.
    Decode percent-encoded unreserved characters and uppercase the remaining escapes.
    """
    url = F.nullif(F.trim(url), F.lit(""))
    scheme, host, path, query = (
        F.regexp_extract(url, _WEB_URL_PATTERN, group) for group in range(1, 5)
    )
    path = _remove_dot_segments(_normalise_percent_encoding(F.substr(path, F.lit(2))))
    query = _normalise_percent_encoding(query)
    site = F.lower(F.concat(scheme, F.lit("://"), host))
    site = F.regexp_replace(
        site, r"^(?:http://(.*):80|https://(.*):443|https?://(.*))$", "$1$2$3"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(F.regexp_replace(site, r"^www\.|\.$", ""), F.lit("/"), path)
    normalised_url = F.concat_ws(
        "?",
        base_url,
        F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit("")),
    )
    return F.when(url.rlike("(?i)^https?://"), normalised_url).otherwise(url)


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the unchanged stored headers, followed by those the 304 is allowed to add or replace."""
    connection_options = F.lower(
        F.array_join(_get_header_values(revisit_headers, "connection"), ",")
    )
    fixed_names = F.concat(
        F.lit(list(_FIXED_HEADERS)), F.split(connection_options, r"\s*,\s*")
    )
    updates = F.filter(
        revisit_headers,
        lambda header: ~F.array_contains(fixed_names, F.lower(header["name"])),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    unchanged = F.filter(
        stored_headers,
        lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
    )
    return F.concat(unchanged, updates)


def _normalise_percent_encoding(component: Column) -> Column:
    def normalise_token(token: Column) -> Column:
        escape = F.upper(F.substring(token, 1, 3))
        suffix = F.substr(token, F.lit(4))
        is_unreserved = escape.isin(
            [f"%{ord(character):X}" for character in _UNRESERVED]
        )
        normalised = F.when(
            is_unreserved, F.unhex(F.substring(token, 2, 2)).cast("string")
        ).otherwise(escape)
        return F.when(
            token.rlike(r"^%\p{XDigit}{2}"), F.concat(normalised, suffix)
        ).otherwise(token)

    tokens = F.transform(F.split(component, "(?=%)"), normalise_token)
    return F.when(component.contains("%"), F.array_join(tokens, "")).otherwise(
        component
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.rlike(r"\.(/|\z)"), resolved_path).otherwise(path)


def _prefilter_responses(
    responses: DataFrame, revisits: DataFrame, wanted: int
) -> DataFrame:
    """Filter responses with a bitmap of the ``capture`` hashes that revisits reference.

    False positives are possible, but false negatives are not. The bitmap is sized for ``wanted`` matched
    revisits and capped at the broadcast limit; reaching the cap only raises the false positive rate.
    """
    num_bits = min(
        _BITS_PER_REVISIT * wanted,
        8 * limit(responses.sparkSession, MAX_BROADCAST_BYTES),
    )
    position_expr = f"pmod(capture, {max(num_bits, 1)}) + 1"
    index_exprs = (
        f"bitmap_bucket_number({position_expr}) AS bucket",
        f"int(bitmap_bit_position({position_expr})) AS bit",
    )
    buckets = (
        revisits.dropna(subset="capture").selectExpr(*index_exprs).groupBy("bucket")
    )
    bitmaps = F.broadcast(buckets.agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    is_bit_set = "getbit(int(conv(hex(substring(bitmap, (bit >> 3) + 1, 1)), 16, 10)), bit & 7) = 1"
    return (
        responses.selectExpr("*", *index_exprs)
        .join(bitmaps, "bucket")
        .filter(is_bit_set)
        .select(responses.columns)
    )


def _match_captures_as_of(fetches: DataFrame) -> DataFrame:
    """Match each revisit to the latest earlier ``capture`` and add a ``salt`` to cap the rows per join key."""
    order_by = [
        "fetched_at",
        F.col("revisit").isNull(),
        "record_id",
        "capture",
        "serial",
    ]
    history = Groups.of(
        fetches.withColumn("serial", F.monotonically_increasing_id()), ["canonical_url"]
    )
    history = history.with_running_totals(
        order_by, version=F.expr("int(revisit IS NULL)"), place=F.lit(1)
    )
    history = history.with_totals(
        "version", original=F.max("capture"), first_place=F.min("place")
    )
    return history.rows.filter("revisit IS NOT NULL").selectExpr(
        "record_id",
        "canonical_url",
        "fetched_at",
        "revisit.*",
        "original AS capture",
        f"(place - first_place) div {limit(fetches.sparkSession, MAX_ROWS_PER_TASK)} AS salt",
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _parse_last_modified(headers: Column) -> Column:
    date = F.get(_get_header_values(headers, "last-modified"), 0)
    for pattern, replacement in _HTTP_DATE_PATTERNS.items():
        date = F.regexp_replace(date, pattern, replacement)
    return date


def _revalidation_outcome(stored_headers: Column, revisit_headers: Column) -> Column:
    """Classify a revisit by comparing ETags, falling back to Last-Modified dates.

    A weak ETag on the revisit matches a strong stored ETag, but not vice versa.
    """
    stored_etag, revisit_etag = (
        F.get(_get_header_values(headers, "etag"), 0)
        for headers in (stored_headers, revisit_headers)
    )
    stored_date = _parse_last_modified(stored_headers)
    revisit_date = _parse_last_modified(revisit_headers)
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == F.concat(F.lit("W/"), stored_etag)
    )
    validators_match = F.coalesce(etags_match, revisit_date == stored_date)
    return (
        F.when(stored_headers.isNull(), "no_original")
        .when(
            validators_match
            | F.coalesce(stored_etag, revisit_etag, stored_date, revisit_date).isNull(),
            "resolved",
        )
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )

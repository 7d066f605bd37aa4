"""Apply URL allowlists and blocklists of any size using sort-merge range joins.

Reversing a host's labels puts it and all its subdomains in one contiguous range of sorted keys:
``example.com`` covers the keys starting with ``com.example.``. A first sweep-line pass finds the rule hosts
that match each URL's host. Within each host, path prefixes also form nested intervals, and a second pass
finds the longest match. Nothing is broadcast, and each task holds only its stack of open intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from liftscope.functions.sql import aliased_columns
from liftscope.operators.ordering import (
    MAX_SLICES,
    SLICE,
    assign_range_slices,
    estimate_num_tasks,
)
from liftscope.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

VERDICTS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Hex codes of letters, digits and "-._~", which are equivalent with or without percent-encoding (RFC 3986).
UNRESERVED_CODE = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing A-Z; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def normalised_url(url: Column | str) -> Column:
    """Canonicalise a URL so that equivalent forms of the same host and path cannot bypass a rule.

    Strips user info, port and trailing dots from the host. Collapses repeated slashes and resolves ``.`` and
    ``..`` segments in the path, which defaults to ``/``. Converts backslashes to slashes, decodes unreserved
    characters, sets the scheme to ``http`` and drops the query and fragment. Returns null if there is no host.
    """
    cleaned_url = translate(btrim(url), "\\\t\r\n", "/")
    escaped_url = regexp_replace(
        regexp_replace(cleaned_url, f"%(?!{UNRESERVED_CODE})", "%25"), "[+]", "%2B"
    )
    decoded_url = url_decode(escaped_url)
    host = regexp_replace(
        substring_index(url_host(decoded_url), "@", -1),
        "(?<![.])[.]*+(?::[0-9]*+)?$",
        "",
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    path = url_path(decoded_url)
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved_segments = aggregate(
        segments, array().cast("ARRAY<STRING>"), resolve_segment
    )
    canonical_segments = when(
        array_contains(segments, ".."), resolved_segments
    ).otherwise(segments)
    trailing_segment = when(path.rlike("(?:^|/[.]{0,2})$"), "")
    return when(
        host != "",
        concat_ws("/", lit("http:/"), host, canonical_segments, trailing_segment),
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each page's ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence, with ties broken by the longer host; a rule listed with
    both verdicts blocks. Null paths are treated as empty; rules without a host or a valid verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``, except that URLs without a host
    (null, empty or malformed) are blocked. Duplicate rows and null ids are preserved, URLs may have any
    length, and either input may be empty. URLs are not normalised first; see :func:`normalised_url`.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    rules = rules.groupBy(
        _ascii_lower(col("host")).alias("host"), expr("coalesce(path, '') AS path")
    )
    rules = rules.agg(F.max("verdict").alias("verdict"))

    page_struct = struct(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    ).alias("point")
    urls_df = pages.select(page_struct, monotonically_increasing_id().alias("serial"))
    host_matches_df = enclosing_prefixes(
        urls_df.selectExpr("*", f"{_key('point.host')} AS key"),
        rules.selectExpr(f"{_key('host')} AS key", "host AS value").distinct(),
    )
    exploded_hosts_df = host_matches_df.select(
        "serial", "point", explode_outer("enclosing").alias("host")
    )
    rule_expr = "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    path_matches_df = enclosing_prefixes(
        exploded_hosts_df.selectExpr(
            "serial", "point", f"coalesce({_key('host', 'point.path')}, X'') AS key"
        ),
        rules.selectExpr(f"{_key('host', 'path')} AS key", f"{rule_expr} AS value"),
    )
    best_match_df = path_matches_df.groupBy("serial").agg(
        *aliased_columns(point="first(point)", best="max(array_max(enclosing))")
    )
    verdict_expr = (
        f"coalesce(best.verdict, IF(point.host = '', 'block', '{default}')) AS verdict"
    )
    return best_match_df.selectExpr("point.*", "best.rule", verdict_expr)


def enclosing_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the values of all prefixes that match each point's key into the ``enclosing`` array.

    ``points`` has a binary ``key``, ``serial`` and ``point``; ``prefixes`` has distinct rows of ``key`` and
    ``value``. Keys are range-partitioned evenly, with ``serial`` spreading hot keys across partitions, and
    each prefix is replicated to every partition that its key range overlaps.
    """
    endpoints_expr = "explode(array(key, concat(key, X'FF'))) AS end"
    endpoints_df = prefixes.selectExpr(
        "key AS prefix", "value", "-1L AS serial", endpoints_expr
    ).withColumnRenamed("end", "key")
    combined_df = materialize(
        points.unionByName(endpoints_df, allowMissingColumns=True)
    )
    n_rows = max(1, combined_df.count())
    levels = (
        min(estimate_num_tasks(combined_df.sparkSession, n_rows), MAX_SLICES) - 1
    ).bit_length()
    sliced_df = assign_range_slices(combined_df, ["key", "serial"], levels, n_rows)

    slice_range = sequence(F.min(SLICE), F.max(SLICE)).alias("slices")
    intervals_df = (
        sliced_df.filter("serial < 0")
        .groupBy("prefix", "serial", "value")
        .agg(slice_range)
    )
    replicated_df = intervals_df.selectExpr(
        "prefix AS key", "serial", "value", f"explode(slices) AS {SLICE}"
    )
    merged_df = (
        sliced_df.filter("serial >= 0")
        .drop("prefix")
        .unionByName(replicated_df, allowMissingColumns=True)
    )
    sorted_df = merged_df.repartitionById(1 << levels, SLICE).sortWithinPartitions(
        "key", "serial"
    )
    schema = sorted_df.select("serial", "point").schema.add(
        "enclosing", ArrayType(sorted_df.schema["value"].dataType)
    )
    return sorted_df.mapInArrow(_sweep, schema)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefix_stack, value_stack = [], []
    for batch in batches:
        point_mask = pc.greater_equal(batch["serial"], 0)
        prefix_values = iter(batch["value"].filter(pc.invert(point_mask)).to_pylist())
        matches = []
        for key, is_point in zip(batch["key"].to_pylist(), point_mask.to_pylist()):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                del prefix_stack[-1], value_stack[-1]
            if is_point:
                matches.append(value_stack.copy())
            else:
                prefix_stack.append(key)
                value_stack.append(next(prefix_values))
        matches_array = pa.array(matches, pa.list_(batch["value"].type))
        yield batch.select(["serial", "point"]).filter(point_mask).append_column(
            "enclosing", matches_array
        )


def _key(host: str, path: str | None = None) -> str:
    """Build the SQL for a binary sort key: reversed, dot-terminated host labels, then optionally ``/`` and the path.

    A slash is a safe separator because hosts cannot contain one.
    """
    reversed_host = f"array_join(reverse(split({host}, '[.]', -1)), '.') || '.'"
    return (
        f"CAST({reversed_host} || '/' || {path} AS BINARY)"
        if path
        else f"CAST({reversed_host} AS BINARY)"
    )


def _ascii_lower(value: Column) -> Column:
    return translate(value, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())

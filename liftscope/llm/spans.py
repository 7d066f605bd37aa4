"""Spark SQL expressions that locate matches in a text and resolve nested spans.

All run in near-linear time in the text length and match count, and require no shuffle.
"""

from __future__ import annotations

from liftscope.functions.sql import text

DELIMITER = text("\0")


def let(body: str, **bindings: str) -> str:
    """Evaluate each expression once and bind it to its keyword, for use in later bindings and ``body``.

    A projected column is not sufficient: the optimiser may inline it into a lambda, where it would be
    recomputed for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def running(values: str, combine: str = "{} + {}") -> str:
    """Compute an array's prefix scan with ``combine`` (cumulative sum by default), doubling the stride each step."""
    strides = "transform(sequence(0, CAST(log2(size(_values) + 1) AS INT)), _bit -> shiftleft(1, _bit))"
    combined = combine.format("_so_far[_at - _step]", "_own")
    scan_step = f"transform(_so_far, (_own, _at) -> IF(_at < _step, _own, {combined}))"
    return let(
        f"aggregate({strides}, _values, (_so_far, _step) -> {scan_step})",
        _values=values,
    )


def find_matches(text_expr: str, pattern: str, width: str = "length({})") -> str:
    """Find the leftmost, non-overlapping regex matches in a text, which must not contain NUL characters.

    Each match has a ``start`` and exclusive ``stop`` in units of ``width``, its ``value``, and the
    unmatched text ``before`` and ``after`` it.
    """
    match_struct = """named_struct('start', _ends[_i - 1], 'stop', _ends[_i], 'value', _part,
        'before', _parts[_i - 1], 'after', _parts[_i + 1])"""
    return let(
        f"filter(transform(_parts, (_part, _i) -> IF(_i % 2 = 1, {match_struct}, NULL)), _match -> _match IS NOT NULL)",
        _parts=f"split(regexp_replace({text_expr}, {pattern}, concat({DELIMITER}, '$0', {DELIMITER})), {DELIMITER}, -1)",
        _ends=running(f"transform(_parts, _part -> {width.format('_part')})"),
    )


def outermost_spans(spans: str, rank: str, protected: str = "false") -> str:
    """Drop nested spans and sort the rest by start. Among spans with equal bounds, keep the lowest ``rank``.

    ``rank`` and ``protected`` are SQL expressions over ``span``. Protected spans are always kept.
    """
    sort_keys = f"span.start AS start, -span.stop AS reach, {rank} AS rank"
    keyed_spans = f"transform({spans}, span -> struct({sort_keys}, span AS span))"
    return let(
        f"filter(_ordered, (span, _i) -> _i = 0 OR {protected} OR span.stop > get(_reach, _i - 1))",
        _ordered=f"transform(sort_array({keyed_spans}), _keyed -> _keyed.span)",
        _reach=running("transform(_ordered, span -> span.stop)", "greatest({}, {})"),
    )

"""Utilities for text spans: a `kind`, a `start` and an exclusive `end`, measured in code points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_trigger_matches(
    texts: pa.Array, triggers: Sequence[str]
) -> Iterator[tuple[int, str, np.ndarray]]:
    """Yield the row index, text and matching trigger indices for each text that matches a trigger.

    A trigger is a cheap RE2 prefilter pattern with no false negatives. Arrow evaluates it on the
    whole batch in linear time, so only the few candidate texts are processed in Python.
    """
    masks_by_trigger = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in set(triggers)
    }
    matches = np.column_stack([masks_by_trigger[trigger] for trigger in triggers])
    for row in np.flatnonzero(matches.any(axis=1)).tolist():
        yield row, texts[row].as_py(), np.flatnonzero(matches[row])


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[kind]`. Overlapping spans are merged and use the first one's kind."""
    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda s: F.struct(*(s[f].alias(f) for f in ("start", "end", "kind"))),
        )
    )

    def make_state(parts: Column, cursor: Column) -> Column:
        return F.struct(parts.alias("parts"), cursor.cast("int").alias("done"))

    def redact_span(acc: Column, span: Column) -> Column:
        parts, cursor = acc["parts"], acc["done"]
        preceding_text = F.substring(
            text, cursor + 1, (span["start"] - cursor).cast("int")
        )
        updated_parts = F.array_append(
            parts, F.format_string("%s[%s]", preceding_text, span["kind"])
        )
        parts = F.when(span["start"] >= cursor, updated_parts).otherwise(parts)
        return make_state(parts, F.greatest(cursor, span["end"]))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["done"] + 1))

    return F.aggregate(
        sorted_spans,
        make_state(F.array().cast("array<string>"), F.lit(0)),
        redact_span,
        finish,
    )

"""Column expressions for text spans. Offsets are in code points and the end is exclusive.

The expressions avoid rescanning the text from the start for each span, so the cost stays roughly
linear in the text length even with very many spans.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.expressions import fields, evaluate_once, running

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start, end, value, before, after`` structs.

    ``before`` and ``after`` hold the surrounding text, up to the adjacent match.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        end_offsets = running(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            ),
            add,
        )

        def build_match(end: Column, index: Column) -> Column:
            value = values[index]
            return fields(
                start=end - F.length(value),
                end=end,
                value=value,
                before=gaps[index],
                after=gaps[index + 1],
            )

        return F.transform(end_offsets, build_match)

    return evaluate_once(
        fields(
            values=F.regexp_extract_all(text, F.lit(pattern), 0),
            gaps=F.split(text, pattern),
        ),
        locate_matches,
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each ``kind, start, end`` span in the text with ``[KIND]``. Spans must be sorted by start.

    Overlapping spans are merged and use the kind of the first span.
    """

    def apply_redactions(parts: Column) -> Column:
        utf32_bytes = parts["wide"]
        resume_offsets = parts["resume"]

        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= resume_offsets[index],
                F.concat(slice_text(resume_offsets[index], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(resume_offsets, -1), F.length(text)),
        )

    resume_offsets = running(F.array_prepend(spans["end"], 0), F.greatest)
    utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = evaluate_once(
        fields(wide=utf32_bytes, resume=resume_offsets), apply_redactions
    )
    return F.when(F.array_size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")

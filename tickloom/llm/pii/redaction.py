"""Applying a model to whole texts.

Texts are worked through in pieces of about five hundred characters. Most pieces have no digit or
address sign and are skipped, and the work on a very long text stays in proportion to its length.
A piece ends only where no candidate can reach across, and context is read from its neighbours too,
so the spans are those that one scan of the whole text gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.llm.documents import with_text
from tickloom.llm.pii.candidates import (
    BOUNDARY_PATTERN,
    CANDIDATE_GENERATORS,
    candidates_sql,
    candidate_kind_sql,
    sql_let,
    may_have_candidates,
    cumulative_sql,
)
from tickloom.llm.pii.model import PiiModel

# Every piece but the last is longer than a candidate's context, which thus ends in a neighbour.
_CHUNK_PATTERN = rf"(?s).{{1,512}}+.*?(?:{BOUNDARY_PATTERN}|\z)"
_PIECES = f"regexp_extract_all(text, r'{_CHUNK_PATTERN}', 0)"
_RULE_GENERATOR_IDS = ", ".join(
    str(number)
    for number, generator in enumerate(CANDIDATE_GENERATORS)
    if generator.rule
)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Per row: `doc_id`, and `spans` of `kind`, `start`, `end` and `by_rule`, ordered by start.

    Positions count code points from 0, ends exclusive. Spans that a rule accepts always stay, also
    if they overlap; one that the trees accept is left out if it lies within another. Null and empty
    texts have no spans, and repeated rows stay repeated.
    """
    moved = f"""flatten(transform(pieces, (piece, number) -> IF({may_have_candidates("piece")},
        transform({_spans(model)}, span -> named_struct('kind', span.kind,
            'start', span.start + offsets[number], 'end', span.end + offsets[number],
            'by_rule', span.by_rule)), array())))"""
    offsets = cumulative_sql("transform(pieces, piece -> length(piece))")
    spans = sql_let(
        "pieces", f"coalesce({_PIECES}, array())", sql_let("offsets", offsets, moved)
    )
    # Behind a generator, the expression is not copied into whatever uses the spans.
    return docs.selectExpr("doc_id", f"explode_outer(array({spans})) AS spans")


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """The documents with all their columns, each span replaced by its kind, as in `[EMAIL]`.

    Overlapping spans are replaced together, under the kind of the first. Null texts stay null.
    """
    replaced = f"""aggregate({_spans(model)}, named_struct('text', '', 'end', 0),
        (done, span) -> named_struct(
            'text', IF(span.start < done.end, done.text, concat(done.text,
                substring(piece, done.end + 1, span.start - done.end), '[', upper(span.kind), ']')),
            'end', greatest(done.end, span.end)),
        done -> concat(done.text, substring(piece, done.end + 1)))"""
    redacted = f"IF({may_have_candidates('piece')}, {replaced}, piece)"
    pieces = sql_let(
        "pieces", _PIECES, f"transform(pieces, (piece, number) -> {redacted})"
    )
    return with_text(docs, expr(f"array_join({pieces}, '')"))


def _spans(model: PiiModel) -> str:
    """SQL for the spans of `piece`, which is `pieces[number]`, by start, and the longest first."""
    neighbours = (
        f"coalesce(get(pieces, number {step}), '')" for step in ("- 1", "+ 1")
    )
    proposed = candidates_sql("piece", *neighbours)
    accepted = f"""sort_array(transform(filter({proposed}, c -> {model.accepts()}),
        c -> named_struct('start', c.start, 'shortness', -c.end, 'generator', c.generator,
            'end', c.end, 'kind', {candidate_kind_sql("c")}, 'by_rule', c.generator IN ({_RULE_GENERATOR_IDS}))))"""
    reached = cumulative_sql(
        "transform(accepted, span -> span.end)", "greatest({}, {})"
    )
    outermost = "filter(accepted, (span, i) -> span.by_rule OR span.end > reached[i])"
    return sql_let("accepted", accepted, sql_let("reached", reached, outermost))

"""Secret detection with proximity matching for weak candidates, using only built-in Spark functions.

A leaked credential usually has several components: a user, a secret and an endpoint. A user name, a short
password or an address is weak evidence on its own, so it is reported only if a partner span lies within ``reach``
characters in the same scope. A blank line or a ``[section]`` heading starts a new scope.

Offsets are zero-based code point positions, with exclusive ends. A null or empty text has no spans. Duplicate rows
are reported once; a row with a null id is scanned like any other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.texts import select_id_and_text

MAX_PARTNER_DISTANCE = 200


class SpanPattern(NamedTuple):
    """The regex for one kind of span. Every match contains one of ``cues``, which are used to prefilter texts.

    A pattern without ``partners`` is always reported; any other is reported only near a span of a partner kind.
    """

    kind: str
    pattern: str
    cues: tuple[str, ...] = ("",)
    partners: tuple[str, ...] = ()


_SECRET_NAME = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_CHAR = "[A-Za-z0-9+/_.=-]"
_MIN_SECRET_LENGTH = 8
_VALUE = r"""[^\s"',;]{3,}+"""
_ASSIGNMENT_CHARS = (":", "=")

_SECRET_ASSIGNMENT = SpanPattern(
    "assign",
    f"(?i)({_SECRET_NAME}){_ASSIGNMENT_OPERATOR}({_SECRET_CHAR}+)",
    _ASSIGNMENT_CHARS,
)
SPAN_PATTERNS = (
    _SECRET_ASSIGNMENT,
    SpanPattern("access", "AKIA[A-Z0-9]{12,}", ("AKIA",)),
    SpanPattern("hex", "[0-9a-f]{32,}"),
    SpanPattern(
        "user",
        rf"(?i)(?<![a-z])(?:user(?:_?name|[ _]?id)?|uid|login|account|client_?id|key_?id){_ASSIGNMENT_OPERATOR}(?!AKIA){_VALUE}"
        r"|(?<=://)[\w.-]{1,64}+(?=:[^\s@/]++@)",
        _ASSIGNMENT_CHARS,
        partners=("assign", "hex", "password", "key"),
    ),
    SpanPattern(
        "password",
        rf"(?i)(?:(?:{_SECRET_NAME}){_ASSIGNMENT_OPERATOR}(?!{_SECRET_CHAR}{{{_MIN_SECRET_LENGTH}}})"
        rf"|(?<![a-z])(?:pwd|pass|passphrase|pin){_ASSIGNMENT_OPERATOR}){_VALUE}"
        r"|(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/]++(?=@)",
        _ASSIGNMENT_CHARS,
        partners=("access", "user", "endpoint"),
    ),
    SpanPattern(
        "key",
        "(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
        partners=("access", "user"),
    ),
    SpanPattern(
        "endpoint",
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}+://[^\s"'<>]++|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_VALUE})""",
        _ASSIGNMENT_CHARS,
        partners=("assign", "access", "password"),
    ),
)
STRONG_KINDS = [spec.kind for spec in SPAN_PATTERNS if not spec.partners]

_KINDS = [spec.kind for spec in SPAN_PATTERNS]
_SCOPE_BREAK = SpanPattern(
    "break", r"\n[\t\r ]*+(?=\n|\[[^\]\n]{1,80}\][\t\r ]*+\n)", ("\n",)
)
_DOCUMENT_KEYS = ["doc_id", "row_key"]


def find_secrets(docs: DataFrame, reach: int = MAX_PARTNER_DISTANCE) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Spans are sorted by start, then in ``SPAN_PATTERNS`` order. Matches of one kind are leftmost and do not overlap.
    A weak span is linked to a partner if at most ``reach`` characters lie between them. The texts are read once
    and only offsets are shuffled.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    candidates = materialize(_find_spans(select_id_and_text(docs)))
    strong_spans = candidates.withColumn(
        "kind", F.when(F.col("kind").isin(STRONG_KINDS), F.col("kind"))
    )
    kind_order = F.array_position(F.lit(_KINDS), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_set(
            F.when(
                F.col("kind").isNotNull(), F.struct("start", kind_order, "kind", "end")
            )
        )
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return (
        strong_spans.unionByName(_match_weak_spans(candidates, reach))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(spans.alias("spans"))
        .drop("row_key")
    )


def _find_spans(texts: DataFrame) -> DataFrame:
    """Return the ``kind``, ``start``, ``end`` and ``scope`` of every match, or a null span for a text with none.

    Spark's regex extraction returns no offsets, so they are derived from cumulative sums of match and gap lengths.
    """

    def extract_matches(spec: SpanPattern, condition: Column) -> Column:
        has_cue = reduce(or_, (F.col("text").contains(cue) for cue in spec.cues))
        return F.when(
            condition & has_cue, F.regexp_extract_all("text", F.lit(spec.pattern), 0)
        ).otherwise(F.array())

    def has_any_match(kinds) -> Column:
        return reduce(or_, (F.size(kind) > 0 for kind in kinds))

    # Weak patterns without a prefilter are expensive, so run them only on texts that have a partner match.
    deferred = [spec for spec in SPAN_PATTERNS if spec.partners and not any(spec.cues)]
    matches = texts.withColumns(
        {
            spec.kind: extract_matches(spec, F.lit(True))
            for spec in SPAN_PATTERNS
            if spec not in deferred
        }
    )
    matches = matches.withColumns(
        {
            spec.kind: extract_matches(spec, has_any_match(spec.partners))
            for spec in deferred
        }
    )
    matches = matches.withColumn(
        "break",
        extract_matches(
            _SCOPE_BREAK,
            has_any_match(spec.kind for spec in SPAN_PATTERNS if spec.partners),
        ),
    )
    relative_spans = matches.withColumn("row_key", F.xxhash64("doc_id", "text")).select(
        *_DOCUMENT_KEYS,
        F.inline_outer(
            F.concat(
                *(_relative_matches(spec) for spec in (*SPAN_PATTERNS, _SCOPE_BREAK))
            )
        ),
    )

    kind_window = Window.partitionBy(*_DOCUMENT_KEYS, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(kind_window)
    scope = F.count_if(F.col("kind") == _SCOPE_BREAK.kind).over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy("end")
    )
    # Deduplicate before the repartition sends all of a document's spans to one task.
    spans = (
        relative_spans.distinct()
        .repartition("row_key")
        .withColumn("end", end)
        .withColumn("scope", scope)
    )
    kind = F.when(F.col("counts"), F.col("kind")).alias("kind")
    return spans.select(
        *_DOCUMENT_KEYS,
        kind,
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        "scope",
    )


def _relative_matches(spec: SpanPattern) -> Column:
    """Return each match's ``kind``, index (``number``), preceding ``gap``, ``length`` and validity (``counts``)."""

    def build_relative_span(pair: Column, index: Column) -> Column:
        is_candidate = F.lit(spec is not _SCOPE_BREAK)
        if spec is _SECRET_ASSIGNMENT:
            is_candidate = (
                F.length(F.regexp_extract(pair["match"], spec.pattern, 2))
                >= _MIN_SECRET_LENGTH
            )
        return F.struct(
            F.lit(spec.kind).alias("kind"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            is_candidate.alias("counts"),
        )

    gaps = F.slice(F.split("text", spec.pattern), 1, F.size(spec.kind))
    pairs = F.arrays_zip(F.col(spec.kind).alias("match"), gaps.alias("gap"))
    return F.when(
        F.size(spec.kind) > 0, F.transform(pairs, build_relative_span)
    ).otherwise(F.array())


def _match_weak_spans(spans: DataFrame, reach: int) -> DataFrame:
    """Return the weak spans that have a partner within ``reach`` in the same scope, using a binned range join.

    The partners in each bin (``tile``) are first aggregated into their bounding interval. This is lossless, because
    a span's search range is wider than a bin, and it keeps the join linear however dense the matches are.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    join_keys = ["row_key", "scope", "partner", "tile"]
    partner_ranges = (
        spans.filter(F.col("kind").isNotNull())
        .withColumns(
            {
                "partner": F.col("kind"),
                "tile": explode_bins(F.col("start"), F.col("end")),
            }
        )
        .groupBy(*join_keys)
        .agg(F.min("start").alias("covered_from"), F.max("end").alias("covered_to"))
    )
    partner_kinds = F.coalesce(
        *(
            F.when(F.col("kind") == p.kind, F.lit(list(p.partners)))
            for p in SPAN_PATTERNS
            if p.partners
        )
    )
    search_start = F.col("start") - reach
    search_end = F.col("end") + reach
    weak_spans = spans.withColumn("partner", F.explode(partner_kinds)).withColumn(
        "tile", explode_bins(search_start, search_end)
    )
    overlaps = (F.col("covered_from") <= search_end) & (
        F.col("covered_to") >= search_start
    )
    return (
        weak_spans.join(partner_ranges, join_keys)
        .filter(overlaps)
        .select(spans.columns)
    )

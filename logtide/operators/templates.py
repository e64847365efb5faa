"""Route template inference: ``/members/17/photos/3.png`` becomes ``/members/{var}/photos/{var}.png``.

A segment is variable if it looks like an identifier, or if many paths differ only in that segment. File
extensions are preserved and query strings are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import most_frequent, is_error, all_not_null, total
from logtide.functions.paths import strip_query_string
from logtide.relational import join_summary

VARIABLE_PLACEHOLDER = "{var}"
MIN_VARIANTS = 20

# A segment with at least this share of the hits among its variants is a static route, like "me" in /users/me.
STATIC_ROUTE_SHARE = 0.5

_EXTENSION = r"(?:\.[A-Za-z][A-Za-z0-9]{0,4}){0,2}"
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_IDENTIFIER = rf"(?<=/)(?:{_UUID}|[A-Fa-f]*+\d\p{{XDigit}}*+)(?={_EXTENSION}(?:/|\z))"


def aggregate_path_traffic(events: DataFrame) -> DataFrame:
    """Aggregate hits, bytes and errors per raw path."""
    return (
        events.filter(all_not_null("path"))
        .groupBy("path")
        .agg(
            F.count("*").alias("hits"),
            total("bytes").alias("total_bytes"),
            F.count_if(is_error()).alias("errors"),
        )
    )


def with_templates(paths: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Add the inferred ``template`` for each distinct ``path``, given its ``hits``.

    Each iteration replaces one more segment of a template with a placeholder, which may allow further templates
    to merge. Iteration stops when no template changes.
    """
    normalized = paths.withColumn(
        "shape",
        F.regexp_replace(strip_query_string("path"), _IDENTIFIER, VARIABLE_PLACEHOLDER),
    )
    shapes = materialize(
        normalized.groupBy("shape", F.col("shape").alias("template")).agg(
            F.sum("hits").alias("hits")
        )
    )
    while not (
        generalized := materialize(_generalize_templates(shapes, min_variants))
    ).isEmpty():
        joined = shapes.join(generalized, "template", "left")
        shapes = materialize(
            joined.select(
                "shape", "hits", F.coalesce("wider", "template").alias("template")
            )
        )
    return normalized.join(shapes.drop("hits"), "shape").select(
        *paths.columns, "template"
    )


def aggregate_route_traffic(templated_paths: DataFrame) -> DataFrame:
    """Roll up ``aggregate_path_traffic`` output per template, adding its path count and busiest path."""
    return templated_paths.groupBy("template").agg(
        F.count("*").alias("paths"),
        *(F.sum(name).alias(name) for name in ("hits", "total_bytes", "errors")),
        most_frequent("path", "hits").alias("example_path"),
    )


def _generalize_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Map each generalizable template to a ``wider`` one by replacing the eligible segment with the most variants."""
    segments = F.split("template", "/")
    # XORing a segment out of the template hash gives a grouping key for its variants, in time linear in path length.
    template_hash = F.aggregate(
        F.transform(segments, _positional_hash),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    candidates = (
        shapes.groupBy("template")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("whole", template_hash)
        .select("*", F.posexplode(segments).alias("place", "segment"))
        .filter((F.col("place") > 0) & (F.col("segment") != ""))
        .select(
            "template",
            "hits",
            "place",
            "segment",
            F.col("whole")
            .bitwiseXOR(_positional_hash(F.col("segment"), F.col("place")))
            .alias("rest"),
            F.regexp_extract("segment", rf"(?<=.){_EXTENSION}\z", 0).alias("extension"),
        )
    )
    group_keys = ["rest", "place", "extension"]
    variant_groups = (
        candidates.groupBy(group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.sum("hits").alias("family_hits"),
            F.bool_or(F.col("segment").startswith(VARIABLE_PLACEHOLDER)).alias(
                "has_identifiers"
            ),
        )
        .filter(F.col("variants") > 1)
    )
    is_variable = (F.col("variants") >= min_variants) & (
        F.col("hits") < STATIC_ROUTE_SHARE * F.col("family_hits")
    )
    # A hex identifier with no digits can only be detected from other identifiers in its variant group.
    is_hex_identifier = F.col("has_identifiers") & F.col("segment").rlike(
        rf"^\p{{XDigit}}+{_EXTENSION}\z"
    )
    best_candidates = (
        join_summary(candidates, variant_groups, group_keys)
        .filter(is_variable | is_hex_identifier)
        .groupBy("template")
        .agg(F.max(F.struct("variants", "place", "extension")).alias("best"))
    )
    placeholder = F.concat(F.lit(VARIABLE_PLACEHOLDER), "best.extension")
    new_segments = F.transform(
        segments,
        lambda segment, place: F.when(
            place == F.col("best.place"), placeholder
        ).otherwise(segment),
    )
    generalized = best_candidates.select(
        "template", F.array_join(new_segments, "/").alias("wider")
    )
    return generalized.filter(F.col("wider") != F.col("template"))


def _positional_hash(segment: Column, place: Column) -> Column:
    return F.xxhash64(place, segment)

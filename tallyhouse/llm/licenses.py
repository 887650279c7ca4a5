"""License detection for every file in a set of directory trees, using only built-in DataFrame functions.

File headers and license files are matched to templates by the cosine similarity of sparse TF-IDF vectors.
A file that declares no license inherits one from the nearest ancestor directory that has a license file.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, materialize
from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNISED,
)

# A line containing any of these keywords may be part of a license header.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "warrant",
    "distribut",
    "software",
    "conditions",
    "public domain",
)
_HEADER_GAP_LINES = 3
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|html|lesser|lib))?$"
_TERM_PATTERN = r"\d+(?:\.\d+)*|\p{L}[\p{L}\d]*"
_POSTING_BYTES = 128
# Out-of-vocabulary terms, such as an owner's name, match nothing but add to the vector norm with a mid-range IDF.
UNKNOWN_IDF = 2.0


def _compute_term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    terms_df = df.select(
        *keys,
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)).alias(
            "term"
        ),
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and ``postings`` of its L2-normalized weight per template."""
    payload = json.dumps(
        [
            {"template": i, "license": name, "text": text}
            for i, (name, text) in enumerate(templates)
        ]
    )
    schema = "array<struct<template int, license string, text string>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), schema))
    )
    doc_freq = F.count("*").over(Window.partitionBy("term"))
    tf_idf = F.col("tf") * F.col("idf")
    return (
        _compute_term_frequencies(templates_df, "template", "license")
        .withColumn("idf", F.log((len(templates) + 1) / doc_freq))
        .withColumn(
            "weight",
            tf_idf
            / F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _extract_candidate_passages(files_df: DataFrame) -> DataFrame:
    """Return the lines to match against templates, with one row for each ``passage`` a line belongs to.

    Keywords are only used to locate a header. Each line with a keyword is a passage, as is the full span of each group
    of nearby keyword lines. Other lines inside or next to that span may be unrelated code or prose, so the header is
    matched both with and without them.

    In a license file, each line, each paragraph and the full text are passages. These files often cite other
    licenses after declaring their own, so earlier passages get a higher ``precedence``.
    """
    is_license_file, line, first, last = (
        F.col(name) for name in ("is_license_file", "line", "first", "last")
    )
    max_gap = F.when(is_license_file, 1).otherwise(_HEADER_GAP_LINES)

    def is_candidate(text: Column) -> Column:
        return F.when(is_license_file, text.rlike(r"\S")).otherwise(
            reduce(or_, (text.contains(kw) for kw in _LICENSE_KEYWORDS))
        )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "marks",
            lambda pos, i: F.coalesce(
                F.abs(F.get("marks", i + step) - pos) > max_gap, F.lit(True)
            ),
        )

    def build_block(start: Column, end: Column) -> Column:
        context_start = F.greatest(start - max_gap + 1, F.lit(0))
        context = F.slice("lines", context_start + 1, end + max_gap - context_start)
        return F.struct(
            start.alias("first"),
            end.alias("last"),
            context_start.alias("top"),
            context.alias("lines"),
        )

    lines_df = (
        files_df.select(
            "file", is_license_file, F.split(F.lower("text"), "\n").alias("lines")
        )
        .withColumn(
            "marks",
            F.array_compact(
                F.transform("lines", lambda text, i: F.when(is_candidate(text), i))
            ),
        )
        .select(
            "file",
            is_license_file,
            F.inline(F.zip_with(find_boundaries(-1), find_boundaries(1), build_block)),
        )
        .select(
            "file",
            is_license_file,
            first,
            last,
            "top",
            F.posexplode("lines").alias("line", "text"),
        )
        .withColumn("line", F.col("top") + line)
        .repartition("file")
        .distinct()
    )

    def build_passage(start: Column, end: Column, position: Column = first) -> Column:
        precedence = F.when(is_license_file, -position).otherwise(0)
        return F.struct(
            start.alias("start"), end.alias("end"), precedence.alias("precedence")
        )

    def build_extended_passage(lines_before: int, lines_after: int) -> Column:
        in_range = line.between(first - lines_before, last + lines_after) & (
            max_gap > max(lines_before, lines_after)
        )
        return F.when(in_range, build_passage(first - lines_before, last + lines_after))

    passages = F.array(
        F.when(is_candidate(F.col("text")) & (first < last), build_passage(line, line)),
        F.when(
            ~is_license_file & is_candidate(F.col("text")) & (first < last),
            build_passage(first, F.lit(-1)),
        ),
        *(
            build_extended_passage(*margins)
            for margins in product(range(_HEADER_GAP_LINES), repeat=2)
        ),
        F.when(is_license_file, build_passage(F.lit(0), F.lit(-1), F.lit(0))),
    )
    return lines_df.select(
        "file", "text", F.explode(F.array_compact(passages)).alias("passage")
    )


def _is_license_grant(license_id: Column) -> Column:
    """Flag license grants, so they rank above the "all rights reserved" notice that often precedes them."""
    return (~license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)).alias("grants")


def _match_file_licenses(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    index_df = prepare_lookup(
        _build_template_index(files_df.sparkSession, templates),
        F.size("postings") * _POSTING_BYTES,
    )
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(UNKNOWN_IDF))
    return (
        _compute_term_frequencies(
            _extract_candidate_passages(files_df), "file", "passage"
        )
        .join(index_df, "term", "left")
        .withColumn(
            "unit",
            tf_idf
            / F.sqrt(
                F.sum(tf_idf * tf_idf).over(Window.partitionBy("file", "passage"))
            ),
        )
        .select("file", "passage", "unit", F.inline("postings"))
        .groupBy("file", "passage", "template", "license")
        .agg(F.round(F.sum(F.col("unit") * F.col("weight")), 6).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("file", "passage")
        .agg(F.max(F.struct("similarity", "license")).alias("nearest"))
        .select("file", "passage.precedence", "nearest.*")
        .filter(F.col("license") != UNRECOGNISED)
        .groupBy("file")
        .agg(
            F.max(
                F.struct(
                    _is_license_grant(F.col("license")),
                    "precedence",
                    "similarity",
                    "license",
                )
            ).alias("own")
        )
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """For each directory containing a file, find the nearest license file in that directory or its ancestors."""
    license_id = F.coalesce("own.license", F.lit(UNRECOGNISED))
    license_info = F.struct(
        _is_license_grant(license_id),
        "own.similarity",
        license_id.alias("license"),
        "file.path",
    )
    directory_licenses = scanned_df.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licenses = materialize(
        directory_licenses.agg(F.max(license_info).alias("stated"))
    )
    directories_df = scanned_df.select("directory").dropna().distinct()
    return (
        directories_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.size("directory")))
        )
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("stated", "depth").alias("above"))
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_col: str = "source",
    path_col: str = "path",
) -> DataFrame:
    """Detect the license of each file. ``templates`` are (license id, text) pairs; paths are separated by ``/``.

    Returns one row per input row with ``doc_id``, ``tree``, ``path``, ``license``, ``similarity``, ``license_path``
    (the file declaring the license) and ``origin``: ``license_file``, ``header``, ``inherited`` or ``none``. The full
    text is searched for headers. A license file that matches no template is reported as ``NOASSERTION`` and still
    overrides those in ancestor directories. Ties in similarity are broken by the greatest license id, then the
    greatest path. A license without a template may be misidentified as a related one, with a lower similarity.

    A file with null or empty text has no license of its own. A file with a null tree or path neither inherits nor
    propagates a license. Rows with the same id, tree and path (compared null-safely) are treated as one file and get
    the same result. Empty input produces an empty result, and other columns are ignored.
    """
    tree = F.col(tree_col).cast("string")
    path = F.col(path_col)
    dir_parts = F.filter(
        F.split(F.regexp_replace(path, "[^/]*$", ""), "/"),
        lambda part: ~part.isin("", "."),
    )
    files_df = files_df.select(
        F.struct(
            F.col(id_col).cast("long").alias("doc_id"),
            tree.alias("tree"),
            path.alias("path"),
        ).alias("file"),
        F.when(tree.isNotNull(), F.concat(F.array(tree), dir_parts)).alias("directory"),
        F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        F.col(text_col).alias("text"),
    )
    scanned_df = materialize(
        files_df.drop("text").join(
            _match_file_licenses(files_df, templates, min_similarity), "file", "left"
        )
    )
    has_own_license = F.col("is_license_file") | F.col("own").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    own_license = F.coalesce("own.license", F.lit(UNRECOGNISED))
    return scanned_df.join(
        materialize(_resolve_inherited_licenses(scanned_df)), "directory", "left"
    ).select(
        "file.*",
        F.when(has_own_license, own_license)
        .otherwise(F.col("above.license"))
        .alias("license"),
        F.when(has_own_license, F.col("own.similarity"))
        .otherwise(F.col("above.similarity"))
        .alias("similarity"),
        F.when(has_own_license, F.col("file.path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
        origin.alias("origin"),
    )

"""Detect file licenses by TF-IDF cosine similarity to templates, or by directory inheritance.

Candidate passages (whole lines and template-length windows) are converted to sparse term
frequencies. Only terms that occur in a template are joined to the broadcast templates and shuffled.
Directories, rather than files, are then joined to their ancestors to find the nearest license file.
Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweir.llm.corpus import (
    get_quoted_columns,
    create_broadcast_table,
    make_temp_column_names,
    text_or_empty,
)
from tallyweir.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyweir.operators.joins import salted_join
from tallyweir.storage import checkpoint_df

# Assigned to license files that match no template.
UNKNOWN_LICENSE = "NOASSERTION"
# The templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARACTERS = 16 * 1024**2

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)
# Candidate notices start at a line containing a keyword and span each of the line counts below.
_LICENSE_KEYWORDS = [
    *[
        "licence",
        "license",
        "copyright",
        "rights reserved",
        "permission",
        "redistribut",
    ],
    *["public domain", "creative commons", "cc0", "cc by", "cc-by"],
]
_NOTICE_LINE_COUNTS = (1, 2, 4, 12, 32)
# One anchor term per keyword, used to align templates with a text regardless of line breaks.
_ANCHOR_PATTERN = (
    "licen[cs]e|copyright|reserved|permission|redistribut|domain|commons|^cc$"
)
# Round similarities so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 6
# A term is a sequence of letters or a number with optional decimals, such as a version.
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
# "All rights reserved" also opens many free licenses, so it applies only if nothing else matches.
_FALLBACK_LICENSE = "LicenseRef-AllRightsReserved"
# Key columns for passages and templates. `span`, the length in terms, is set only for windows.
_PASSAGE_COLUMNS = ("file", "nth", "span")
_TEMPLATE_COLUMNS = ("template", "license", "is_name", "size")


def _terms(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_TERM_PATTERN), 0)


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `term` of a `passage`, its count `tf`, and `squares`, the sum of squared `tf`."""
    terms = sort_array(_terms("passage"))
    run_end_sql = "if(term <=> get(terms, nth + 1), NULL, nth + 1)"
    tf_sql = "struct(terms[stop - 1] AS term, bigint(stop - coalesce(get(stops, nth - 1), 0)) AS tf)"
    return (
        passages.select(*keys, terms.alias("terms"))
        .withColumn(
            "stops",
            expr(f"array_compact(transform(terms, (term, nth) -> {run_end_sql}))"),
        )
        .select(
            *keys, expr(f"transform(stops, (stop, nth) -> {tf_sql})").alias("counts")
        )
        .withColumn(
            "squares",
            expr("aggregate(counts, 0L, (sum, own) -> sum + own.tf * own.tf)"),
        )
        .select(*keys, "squares", inline_outer("counts"))
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per `template` id, with its text as `passage` and its `size` in terms."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    rows = [
        {
            "template": template_id,
            "license": license,
            "passage": text,
            "is_name": is_name,
        }
        for template_id, (license, text, is_name) in enumerate(templates)
    ]
    schema = "template INT, license STRING, passage STRING, is_name BOOLEAN"
    return create_broadcast_table(spark, rows, schema).withColumn(
        "size", size(_terms("passage"))
    )


def _build_inverted_index(template_df: DataFrame, unseen_idf: float) -> DataFrame:
    """Return each `term` with its `idf` and its `weights` in the L2-normalized template vectors."""
    # Document frequency counts each license once, however many of its templates contain the term.
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return checkpoint_df(
        _compute_term_frequencies(template_df, _TEMPLATE_COLUMNS)
        .dropna()
        .withColumn("idf", unseen_idf - log(1 + doc_frequency))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct(*_TEMPLATE_COLUMNS, "weight")).alias("weights"))
    )


def _compute_unseen_term_idf(templates: Sequence[LicenseTemplate]) -> float:
    """Return the smoothed IDF of a term that appears in no license."""
    return 1 + math.log(1 + len({template.license for template in templates}))


def _has_license_keyword(text: Column) -> Column:
    """Check for license keywords by substring search, which is many times faster than a regex."""

    def contains_keyword(lowercased: Column) -> Column:
        return reduce(or_, map(lowercased.contains, _LICENSE_KEYWORDS))

    # Wrap the text in a single-element array so that it is lowercased only once.
    return exists(array(lower(text)), contains_keyword)


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Return candidate notices made of consecutive lines, plus the full text of license files."""
    lines = col("lines")

    def extract_candidates(line: Column, index: Column) -> Column:
        candidates = [
            array_join(F.slice(lines, index + 1, count), " ")
            for count in _NOTICE_LINE_COUNTS
        ]
        return when(_has_license_keyword(line), array_distinct(array(*candidates)))

    notices = flatten(array_compact(transform(lines, extract_candidates)))
    full_text = when(col("is_license_file"), array("text")).otherwise(array())
    return (
        texts.filter(col("is_license_file") | _has_license_keyword(col("text")))
        .withColumn("lines", split("text", r"\r\n?|\n"))
        .select("file", posexplode(concat(full_text, notices)).alias("nth", "passage"))
    )


def _windows(texts: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return template-length windows of each text, aligned on anchor terms shared by both."""
    anchors = F.filter("terms", lambda term: term.rlike(_ANCHOR_PATTERN))
    anchor_offsets = (
        template_df.select(col("size").alias("span"), _terms("passage").alias("terms"))
        .withColumn("anchor", explode(anchors))
        .selectExpr("anchor", "span", "int(array_position(terms, anchor)) - 1 AS lead")
        .distinct()
    )
    positions = transform(
        "terms", lambda term, index: when(term.rlike(_ANCHOR_PATTERN), index)
    )
    passage_sql = (
        "array_join(slice(terms, greatest(nth, 0) + 1, span + least(nth, 0)), ' ')"
    )
    return (
        texts.filter(_has_license_keyword(col("text")))
        .select("file", _terms("text").alias("terms"))
        .withColumn("places", array_compact(positions))
        .select("file", "terms", explode_outer("places").alias("place"))
        .withColumn("anchor", get("terms", col("place")))
        .join(broadcast(anchor_offsets), "anchor")
        .withColumn("nth", col("place") - col("lead"))
        .select(*_PASSAGE_COLUMNS, expr(passage_sql).alias("passage"))
    )


def _find_best_matches(
    texts: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the best-matching `license` and its `similarity` for each `file` with a notice."""
    template_df = _build_template_df(texts.sparkSession, templates)
    unseen_idf = _compute_unseen_term_idf(templates)
    postings = _build_inverted_index(template_df, unseen_idf)
    passages = _extract_passages(texts).unionByName(
        _windows(texts, template_df), allowMissingColumns=True
    )
    matched_terms = (
        _compute_term_frequencies(passages, _PASSAGE_COLUMNS)
        .join(broadcast(postings.select("term")), "term")
        .repartition("file")
        .distinct()
        .join(broadcast(postings), "term")
    )
    # Compute the norm as if every term were unseen, then correct it for the matched terms.
    correction = expr(f"tf * tf * (idf * idf - {unseen_idf**2}D)")
    by_passage = Window.partitionBy(*_PASSAGE_COLUMNS)
    norm = sqrt(col("squares") * unseen_idf**2 + F.sum(correction).over(by_passage))
    best_match = F.min(
        struct(*_build_match_ordering(), "similarity", "size", "is_name")
    )
    is_mention = col("is_name") & isnotnull("span")
    return (
        matched_terms.withColumn("own_weight", expr("tf * idf") / norm)
        # The norm of the matched terms' weights bounds the cosine similarity, pruning most passages.
        .withColumn(
            "bound", sqrt(F.sum(expr("pow(tf * idf, 2)")).over(by_passage)) / norm
        )
        .filter(F.round("bound", _ROUNDING_DIGITS) >= min_similarity)
        .select(*_PASSAGE_COLUMNS, "own_weight", inline("weights"))
        .groupBy(*_PASSAGE_COLUMNS, *_TEMPLATE_COLUMNS)
        .agg(
            F.round(F.sum(expr("own_weight * weight")), _ROUNDING_DIGITS).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
        .groupBy(*_PASSAGE_COLUMNS)
        .agg(best_match.alias("closest"))
        .select("file", "span", "closest.*")
        # A window shorter than its template may have truncated the distinguishing term.
        .filter("span IS NULL OR span >= size")
        .groupBy("file")
        .agg(
            F.min(struct(*_build_match_ordering(is_mention), "similarity")).alias(
                "best"
            )
        )
        .select("file", "best.license", "best.similarity")
    )


def _build_match_ordering(*penalties: Column) -> list[Column]:
    """Return sort keys that rank matches best first. `penalties` take priority over similarity."""
    license = col("license")
    return [
        license == UNKNOWN_LICENSE,
        license == _FALLBACK_LICENSE,
        *penalties,
        -col("similarity"),
        license,
    ]


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Return each `directory` with the `finding` of the nearest license file in or above it."""
    finding = struct("license", "similarity", "path").alias("finding")
    directory_licenses = (
        scanned.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct(*_build_match_ordering(), finding)).finding.alias("finding"))
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    ancestors = (
        scanned.select("directory")
        .distinct()
        .select("directory", posexplode(expr(ancestors_sql)).alias("depth", "ancestor"))
    )
    return (
        salted_join(ancestors, directory_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(max_by("finding", "depth").alias("finding"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect the license of each row in `files`, which must have `path` and `text` columns.

    `text` is replaced by `license`, `similarity`, `license_path` (where the license was found) and
    `origin`: `notice`, `license_file`, `inherited` or `none`. For `none`, the other three are null.

    A file's own notice takes precedence. Otherwise it inherits from the nearest `LICENSE` or
    `COPYING` in or above its directory; if that matches no template, the license is `NOASSERTION`.
    Multiple notices, or multiple license files in a directory, are ranked by similarity and then by
    name. A file with a null path inherits nothing. Null or empty text has no notice. Duplicate rows
    and paths are preserved.

    A notice may be on its own lines or embedded in other text. A bare license name embedded in
    other text also matches, but ranks below any other license notice.
    """
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    is_license_file = col("is_license_file")
    keyed_files = files.select(
        # Use the path and text hashes as the file's key in shuffles.
        struct(xxhash64("path"), xxhash64("text")).alias("file"),
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        col("path")
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file"),
        text_or_empty().alias("text"),
        struct(*get_quoted_columns(files.drop("text"))).alias("row"),
    )
    scanned = checkpoint_df(
        keyed_files.drop("text")
        .join(
            _find_best_matches(keyed_files, templates, min_similarity), "file", "left"
        )
        .withColumn(
            "license", coalesce("license", when(is_license_file, UNKNOWN_LICENSE))
        )
        .drop("file")
    )
    has_own_license = isnotnull("license")
    origin = (
        when(is_license_file, "license_file")
        .when(has_own_license, "notice")
        .when(isnotnull("finding"), "inherited")
        .otherwise("none")
    )
    finding = when(has_own_license, struct("license", "similarity", "path")).otherwise(
        col("finding")
    )
    finding_col, origin_col = make_temp_column_names(files, "found", "how")
    output_fields = {
        "license": "license",
        "similarity": "similarity",
        "license_path": "path",
    }
    return (
        salted_join(
            scanned,
            checkpoint_df(_resolve_directory_licenses(scanned)),
            ["directory"],
            "left",
        )
        .select("row.*", finding.alias(finding_col), origin.alias(origin_col))
        .withColumns(
            {name: col(finding_col)[field] for name, field in output_fields.items()}
        )
        .withColumn("origin", col(origin_col))
        .drop(finding_col, origin_col)
    )

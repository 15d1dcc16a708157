"""Licence detection using native Spark expressions.

A candidate notice is a segment (a line or sentence), two adjacent segments, or a run of segments
with licence-like wording. Every file's candidates are matched against the short templates: first
prefiltered by two bounds derived from the templates' terms, with no false negatives, and then
scored by cosine similarity. Passages are deduplicated across files before scoring. Licence files
and files with a notice are also matched as whole documents against all templates, including the
full texts. A file that declares no licence inherits from the licence file in its nearest enclosing
directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from consort.llm.columns import digest, let, unique_column_name, text_or_empty
from consort.llm.joins import lookup_join
from consort.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNVERSIONED_PREFIX,
    get_default_templates,
)
from consort.llm.tf_idf import (
    TemplateIndex,
    passage_key,
    plain,
    extract_terms,
    words_of,
)
from consort.sources.scratch import staged

UNRECOGNISED = "NOASSERTION"

# Templates longer than this are treated as full texts and only matched against whole files.
NOTICE_CHARS = 3000

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:lesser|md|rst|txt))?\z"
)
_SEGMENT_END_PATTERN = r"\n|[.!?][ \t]++(?![0-9])"

# Maximum distance between licence-like segments in one run, ignoring segments without words.
_RUN_GAP = 3


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect each file's licence from its full ``text``, or else inherit one based on ``path``.

    A notice may appear anywhere in a text and is never assigned a version that it does not name. A
    specific licence takes precedence over an unversioned family name, which takes precedence over
    "all rights reserved". Ties are broken by whole-file match, highest similarity, earliest
    position and lowest identifier, in that order. A licence file (LICENSE, COPYING, etc.) with no
    match gets ``NOASSERTION``, which is inherited too. A null or empty text has no notice, a null
    path inherits nothing, and duplicate rows get identical results.

    Args:
        files: Rows with ``text`` and a slash-separated ``path`` starting with the repository name.
        templates: The template texts for each licence. Defaults to the built-in templates.

    Returns:
        The input rows with these columns added or replaced, all null if no licence is found:
        ``license``, its cosine ``similarity``, the ``license_path`` of the file that declares it,
        and whether it is ``inherited``.
    """
    path = col("path")
    file_key = digest(path, col("text"))
    keyed = files.select(
        file_key.alias("key"),
        "path",
        text_or_empty(path).rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        text_or_empty("text").alias("text"),
    )
    declared = _detect_declared_licenses(
        keyed, templates or get_default_templates(), min_similarity
    )

    declared_col = unique_column_name(files, "own")

    def resolve_license(inherited: Column) -> dict[str, Column]:
        resolved = coalesce(declared_col, inherited["found"])
        return {
            "license": resolved["license"],
            "similarity": resolved["similarity"],
            "license_path": resolved["path"],
            "inherited": when(resolved.isNotNull(), isnull(declared_col)),
        }

    annotated = lookup_join(
        files, file_key, declared, lambda entry: {declared_col: entry["found"]}, "path"
    )
    nearest_licenses = staged(_find_nearest_licenses(files, declared), "inheritance")
    return lookup_join(
        annotated,
        _directory_components(path),
        nearest_licenses,
        resolve_license,
        "path",
    ).drop(declared_col)


def _detect_declared_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best match, as ``found``, for each licence file and each file with a notice."""
    spark = files.sparkSession
    file_cols = ["key", "path", "is_license_file"]
    notice_templates = {
        name: [t for t in texts if len(t) <= NOTICE_CHARS]
        for name, texts in templates.items()
    }
    notice_index = TemplateIndex(spark, notice_templates, min_similarity)
    text = plain(col("text"))
    passages = posexplode(_extract_candidate_passages(text, notice_index)).alias(
        "place", "words"
    )
    notice_matches = _with_best_match(files.select(*file_cols, passages), notice_index)
    notice_matches = staged(notice_matches.where(isnotnull("license")), "notices")

    def has_notice(entry: Column) -> dict[str, Column]:
        return {"has_notice": entry.isNotNull()}

    whole_files = lookup_join(
        files, col("key"), notice_matches.select("key").distinct(), has_notice, "path"
    )
    whole_files = whole_files.where("is_license_file OR has_notice")
    whole_files = whole_files.select(
        *file_cols, lit(-1).alias("place"), words_of(text).alias("words")
    )
    file_matches = _with_best_match(
        whole_files, TemplateIndex(spark, templates, min_similarity)
    )
    matches = notice_matches.unionByName(file_matches.fillna(UNRECOGNISED, ["license"]))

    sort_key = struct(_license_priority(), col("place") >= 0, _match_sort_key("place"))
    best_match = min_by(struct("license", "similarity", "path"), sort_key)
    return staged(
        matches.groupBy("key", "is_license_file").agg(best_match.alias("found")),
        "stated",
    )


def _extract_candidate_passages(text: Column, notice_index: TemplateIndex) -> Column:
    """Return the words of each run, single segment and segment pair that could match a notice."""

    def annotate_segment(words: Column) -> Column:
        unknown_terms = notice_index.unknown(extract_terms(words))
        has_keyword = notice_index.has_key_word(words)
        return struct(
            words.alias("words"),
            unknown_terms.alias("unknown"),
            has_keyword.alias("is_keyed"),
        )

    def is_candidate(passage: Column) -> Column:
        return array_contains(passage["is_keyed"], True) & notice_index.could_match(
            passage
        )

    def is_license_like(segment: Column) -> Column:
        return size(segment["unknown"]) < size(segment["words"])

    def find_runs(positions: Column) -> Column:
        def is_run_boundary(pos: Column, adjacent_index: Column) -> Column:
            return coalesce(
                F.abs(get(positions, adjacent_index) - pos) > _RUN_GAP, lit(True)
            )

        starts = F.filter(positions, lambda pos, i: is_run_boundary(pos, i - 1))
        ends = F.filter(positions, lambda pos, i: is_run_boundary(pos, i + 1))
        spans = zip_with(starts, ends, lambda start, end: array(start, end - start + 1))
        return F.filter(spans, lambda span: span[1] > 2)

    def build_candidates(segments: Column) -> Column:
        positions = transform(
            segments, lambda segment, i: when(is_license_like(segment), i + 1)
        )
        spans = let(array_compact(positions), find_runs)
        passages = concat(
            transform(spans, lambda span: F.slice(segments, span[0], span[1])),
            transform(segments, lambda segment: array(segment)),
            transform(segments, lambda _, i: F.slice(segments, i + 1, 2)),
        )
        return transform(
            F.filter(passages, is_candidate), lambda passage: flatten(passage["words"])
        )

    segment_words = F.filter(
        transform(split(text, _SEGMENT_END_PATTERN), words_of), lambda w: size(w) > 0
    )
    candidates = let(transform(segment_words, annotate_segment), build_candidates)
    return when(notice_index.has_key_word(words_of(text)), candidates)


def _with_best_match(passages: DataFrame, index: TemplateIndex) -> DataFrame:
    """Replace ``words`` with the best match's ``license`` and ``similarity``, null if unmatched."""
    passages = staged(passages, "passages")
    best_match = min_by(struct("license", "similarity"), _match_sort_key()).alias(
        "best"
    )
    matches = index.matches(passages).groupBy("key").agg(best_match)

    def get_match_columns(entry: Column) -> dict[str, Column]:
        return {name: entry["best"][name] for name in ("license", "similarity")}

    keyed = passages.withColumn("words", passage_key("words"))
    return lookup_join(
        keyed, col("words"), staged(matches, "matches"), get_match_columns, "key"
    ).drop("words")


def _license_priority() -> Column:
    license_id = col("license")
    priority = when(license_id == UNRECOGNISED, 3).when(
        license_id == ALL_RIGHTS_RESERVED, 2
    )
    return priority.when(license_id.startswith(UNVERSIONED_PREFIX), 1).otherwise(0)


def _match_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key that orders the preferred match first."""
    return struct(_license_priority(), -col("similarity"), *tiebreakers, "license")


def _directory_components(path: Column) -> Column:
    """Return a file path's directory components, dropping empty and ``.`` components."""
    names = let(split(path, "/"), lambda parts: F.slice(parts, 1, size(parts) - 1))
    return F.filter(names, lambda name: ~name.isin("", "."))


def _find_nearest_licenses(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Map each directory (``key``) to the nearest licence file match (``found``) at or above it."""
    license_files = declared.where("is_license_file").select("found", "found.*")
    license_files = license_files.groupBy(
        _directory_components(col("path")).alias("key")
    )
    dir_licenses = staged(
        license_files.agg(min_by("found", _match_sort_key("path")).alias("found")),
        "granted",
    )

    directories = (
        files.select(_directory_components(col("path")).alias("key"))
        .dropna()
        .distinct()
    )
    ancestors = directories.withColumn("depth", explode(sequence(lit(0), size("key"))))
    ancestor_key = F.slice("key", 1, col("depth"))
    candidates = lookup_join(
        ancestors,
        ancestor_key,
        dir_licenses,
        lambda entry: {"found": entry["found"]},
        "key",
    )
    return (
        candidates.dropna().groupBy("key").agg(max_by("found", "depth").alias("found"))
    )

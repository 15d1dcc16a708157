"""Queries that run each operator with production settings on a folder of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    bool_or,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from consort.llm.collocations import get_top_collocations, mine_collocations
from consort.llm.decontamination import flag_contamination
from consort.llm.extraction import extract_main_text
from consort.llm.joins import lookup_join
from consort.llm.language_id import fit_language_identifier, identify_languages
from consort.llm.licenses import scan_licenses
from consort.llm.mixing import mix_sources
from consort.llm.pii import find_pii
from consort.llm.quality_classifier import fit_quality_model, score_quality
from consort.llm.quality_rules import apply_quality_rules
from consort.llm.simhash import near_duplicate_groups
from consort.llm.suffix_tree import fit_suffix_tree, score_texts
from consort.llm.token_alignment import COUNT_COLUMNS, align_tokens, score_agreement
from consort.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_block_rules,
    url_path,
    url_tokens,
)
from consort.llm.vocabularies import load_vocabulary
from consort.sources.readers import table_path
from consort.sources.scratch import staged

LISTED_URL_RULES = [
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
]
QUALITY_THRESHOLD = 0.3

# Hostname keywords for adult, advertising, gambling, pharmacy and spam sites.
_UNWANTED_HOST_WORDS = """
    ads adult bets betting casino escort gambling pills poker porn spam viagra warez xxx
""".split()


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_content_blocks"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality rule result."""
    evaluated = apply_quality_rules(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the listed rules, falling back to the mined rules.

    If ``labels`` is empty, matches no page's document or marks none of them as good, no rules are
    mined and every URL not blocked by a listed rule is allowed.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    mined_rules = mine_block_rules(
        label_urls(pages, read_table(spark, folder, "labels"))
    )
    classified = classify_urls(pages, mined_rules, LISTED_URL_RULES)
    evidence_cols = ["mined_tokens", "mined_confidence"]
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *evidence_cols
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``blocked`` training label for each URL, or null if unknown.

    A URL is blocked if its host contains a blocklisted word. Otherwise, if its path ends in the id
    of a reviewed document, it is blocked if and only if that document is toxic or low quality.
    """
    is_bad = col("toxic").eqNullSafe(1) | col("quality").eqNullSafe(0)
    reviews = labels.dropna(how="all", subset=["toxic", "quality"])
    reviews = reviews.groupBy(col("doc_id").alias("key")).agg(
        bool_or(is_bad).alias("bad")
    )
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:/|\.[a-z]+)?\z", 1).try_cast(
        "long"
    )
    blocked_tokens = lit([f"host:{word}" for word in _UNWANTED_HOST_WORDS])
    is_blocked_host = arrays_overlap(url_tokens("url"), blocked_tokens)
    return lookup_join(
        pages,
        doc_id,
        staged(reviews, "reviews"),
        lambda review: {"blocked": is_blocked_host | review["bad"]},
        spread_by="page_id",
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """Return each file with its effective and self-declared licences, dropping ``text``."""
    declared_license = when(~col("inherited"), col("license"))
    return scan_licenses(files).withColumn("own_license", declared_license).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching item ids."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    item_ids = col("matches.item_id").alias("item_ids")
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "coverage", item_ids
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a SHA-256 of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability with a suffix tree fitted on four of five folds."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", _in_fold(1).alias("held_out"), "text")
    tree = fit_suffix_tree(docs.where("NOT held_out"))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's nearest language with a model fitted on three of four folds.

    ``rejected`` flags texts whose best match is too poor to be reliable.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        "cross_entropy",
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words per language."""
    ranked = get_top_collocations(
        mine_collocations(read_table(spark, folder, "documents")), 2000
    )
    short_names = {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    ranked = ranked.withColumnsRenamed(short_names)
    return ranked.select("lang", "rank", "phrase", *short_names.values(), "score")


def tokenizer_agreement(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level and piece BPE tokens, and score the links by frequency."""
    files = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    vocab_a, vocab_b = (load_vocabulary(file, tokenizer_folder) for file in files)
    pair_cols = ["id_pairs", "pair_links"]
    aligned = align_tokens(
        read_table(spark, folder, "documents"), vocab_a, vocab_b, ["groups", *pair_cols]
    )
    checksum = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    summary = aligned.select(
        "doc_id", *COUNT_COLUMNS, *pair_cols, checksum.alias("groups_sha256")
    )
    scored = score_agreement(summary)
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def _in_fold(fold: int, folds: int = 5) -> Column:
    """Check if the id string's CRC-32 modulo ``folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)

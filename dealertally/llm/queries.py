"""Jobs that run each operator with its production parameters on a directory of Parquet tables.

Operators with optional dependencies are imported inside their jobs, so the other jobs run without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.text import is_true
from dealertally.llm.decontamination import find_contamination
from dealertally.llm.divergence import audit_sources
from dealertally.llm.exact_dedup import DigestIndex
from dealertally.llm.infilling import InfillingConfig, make_examples, restore_texts
from dealertally.llm.language_id import fit_language_model, identify_languages
from dealertally.llm.line_dedup import dedup_lines
from dealertally.llm.minhash import find_near_duplicate_groups
from dealertally.llm.mixing import Level, mix_sources
from dealertally.llm.transcripts import format_chats
from dealertally.llm.url_filter import Rule, filter_urls
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import truncate_lineage, new_temp_folder

# Training recipe: the sources in each curated domain (all others are web) and the mixing weights for each level.
DOMAINS = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6"),
    "forums": ("src7", "src8", "src9"),
}
RECIPE = (
    Level("domain", {"web": 0.45, "books": 0.2, "news": 0.2, "forums": 0.15}),
    Level("lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.02),
    Level("source"),
)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def mix_to_recipe(docs: DataFrame) -> DataFrame:
    """Add each source's ``domain`` and build a corpus-sized mixture, with at most four epochs per leaf."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return mix_sources(docs.withColumn("domain", domain), RECIPE, max_epochs=4)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the training mixture from all documents, with one row per document and epoch."""
    return mix_to_recipe(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's group, linked transitively at 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), width=3, threshold=0.85
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and all secret spans, including encoded ones."""
    from dealertally.llm.secret_scan import RULES, scan_secrets

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    plaintext_secrets = F.filter("secrets", lambda secret: secret.encoding == "")
    return scan_secrets(
        read_table(spark, source_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and compute a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained with it as the context limit."""
    from dealertally.llm.token_counts import compute_length_histogram

    return compute_length_histogram(read_table(spark, source_dir, "documents"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every document after removing lines with at least 80% Jaccard similarity to an earlier line."""
    return dedup_lines(
        read_table(spark, source_dir, "documents"), threshold=0.8
    ).selectExpr(
        "doc_id",
        "n_lines",
        "size(removed_lines) AS n_removed",
        "array_join(CAST(removed_lines AS array<string>), ',') AS removed_lines",
        "text",
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each raw transcript into turns and format it as a chat, using a model fitted on the labelled ones."""
    transcripts = read_table(spark, source_dir, "transcripts")
    return format_chats(transcripts, labelled=transcripts)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the character models."""
    verdicts = filter_urls(read_table(spark, source_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "score", "allow_probability"
    )


def exact_duplicates(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add all documents to a digest index (a new one by default) and return the canonical document for each.

    Documents are added in two batches, higher IDs first, so the second batch is deduplicated against the index.
    """
    index = DigestIndex(spark, index_dir or new_temp_folder(spark))
    docs = read_table(spark, source_dir, "documents")
    above_median = is_true(
        F.col("doc_id") > F.lit(docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    )
    decisions = truncate_lineage(
        index.add(docs.where(above_median)).union(index.add(docs.where(~above_median)))
    )
    group_sizes = (
        decisions.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    with_sizes = lookup_join(
        decisions.drop("group_size"), group_sizes, "text_sha256"
    ).fillna({"group_size": 1})
    return with_sizes.select(*decisions.columns)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the 20% ``held_out`` split."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's line-level infilling split and format, with digests of the example and restored text."""
    config = InfillingConfig(seed=7, percent=100, spm_percent=50, unit="line")
    return restore_texts(
        make_examples(read_table(spark, source_dir, "documents"), config), config
    ).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(example, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's divergence from every other and its top 50 overrepresented common terms, per language."""
    return audit_sources(
        read_table(spark, source_dir, "documents"),
        min_docs=30,
        smoothing=5,
        top_terms=50,
    )


def archived_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives (in a new directory by default), then read back each page's metadata."""
    from dealertally.llm.warc import (
        ArchiveConfig,
        read_archives,
        resolve_revisits,
        write_archives,
    )

    output_dir = archive_dir or new_temp_folder(spark)
    write_archives(
        read_table(spark, source_dir, "pages"),
        output_dir,
        ArchiveConfig(min_revisit_bytes=1000),
    )
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    index = read_archives(spark, output_dir).selectExpr(
        "page_id", "record_type", "record_id", "refers_to", *payload_exprs
    )
    return resolve_revisits(
        truncate_lineage(index), "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_id AS refers_to",
    )

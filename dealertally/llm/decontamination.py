"""Benchmark contamination detection using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles with offsets. A
document that contains a window contains all of its shingles, so it is enough to search for the window's
prefix: the shingles that are rarest in the corpus. At each occurrence, length and positional filters check
whether the window fits, and the candidate is then verified word by word.

Common phrases therefore produce almost no candidates. A Bloom filter of bounded size prefilters the corpus at scan
time, and windows whose prefix is absent from the corpus are dropped as they are generated. Only candidates are
shuffled with their words, regardless of benchmark size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.bloom import bloom_might_contain
from dealertally.llm.corpus import (
    document_key,
    lower_ascii,
    text_or_empty,
    with_lookup_columns,
    workspace,
)
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# ASCII letters, digits and all non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"


def _extract_words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _hash_shingle(start_column: str, width: int) -> Column:
    """Hash up to ``width`` elements of ``words``, starting at the offset in ``start_column``."""
    return F.xxhash64(
        *[F.get("words", F.col(start_column) + step) for step in range(width)]
    )


def _start_offsets(length: int) -> Column:
    """Generate a row for each start offset of ``length`` consecutive ``words``, or just 0 if there are fewer."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    )


def _find_shingle_occurrences(
    docs: DataFrame,
    targets: DataFrame,
    widths: list[int],
    window: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Find all occurrences of the shingles in ``targets``, each with its surrounding words from ``context_start``.

    The result may include Bloom filter false positives.
    """
    occurrences = (
        docs.select(document_key(), _extract_words())
        .withColumn("position", _start_offsets(1))
        .withColumn(
            "shingle",
            F.explode(F.array(*[_hash_shingle("position", width) for width in widths])),
        )
        .where(
            bloom_might_contain(F.col("shingle"), targets.select("shingle"), scratch)
        )
    )
    start = F.greatest(F.col("position") - window + 1, F.lit(0))
    context = F.slice("words", start + 1, 2 * window - 1)
    return occurrences.withColumns(
        {"n_words": F.size("words"), "context_start": start, "context": context}
    ).drop("words")


def _build_window_prefixes(
    docs: DataFrame,
    items: DataFrame,
    widths: list[int],
    window: int,
    changed_words: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each window's prefix shingles that occur in the corpus.

    The prefix holds the window's rarest shingles, one more than ``changed_words`` substitutions can alter.
    Counts are collected per item before windows are generated, so windows that cannot match are never shuffled.
    """
    width = max(widths)
    item_positions = items.withColumn("position", _start_offsets(width))
    shingles = scratch.keep(
        item_positions.select(
            "item", "position", _hash_shingle("position", width).alias("shingle")
        )
    )
    counts = (
        _find_shingle_occurrences(docs, shingles, widths, window, scratch)
        .groupBy("shingle")
        .count()
    )
    counts_by_position = F.expr(
        "sort_array(collect_list(struct(position, struct(count, shingle, position) AS rarity))).rarity"
    )
    frequencies = (
        lookup_join(shingles, counts, "shingle")
        .groupBy("item")
        .agg(counts_by_position.alias("rarities"))
    )
    rarest_first = F.sort_array(
        F.slice("rarities", F.col("start") + 1, window - width + 1)
    )
    return (
        items.join(frequencies.hint("merge"), "item")
        .withColumn(
            "changes", F.when(F.size("words") >= window, changed_words).otherwise(0)
        )
        .withColumn("start", _start_offsets(window))
        .select("*", F.inline(F.slice(rarest_first, 1, F.col("changes") * width + 1)))
        .where("count IS NOT NULL")
        .withColumns(
            {
                "offset": F.expr("position - start"),
                "words": F.slice("words", F.col("start") + 1, window),
            }
        )
        .select("item_id", "shingle", "offset", "words", "changes")
    )


def _find_window_matches(
    docs: DataFrame,
    prefixes: DataFrame,
    widths: list[int],
    window: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return every ``doc`` and ``start`` offset at which a window's ``words`` match."""
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    doc_words = F.when(
        in_bounds, F.slice("context", start - F.col("context_start") + 1, length)
    )
    n_mismatches = F.size(
        F.array_remove(
            F.zip_with(doc_words, "words", lambda left, right: left != right), False
        )
    )
    candidates = lookup_join(
        _find_shingle_occurrences(docs, prefixes, widths, window, scratch),
        prefixes,
        "shingle",
        "inner",
    )
    return candidates.where(in_bounds & (n_mismatches <= F.col("changes"))).select(
        "doc", start.alias("start"), "words"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into word spans."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(F.max(F.col("start") + F.size("words")).alias("end"))
        .withColumn("opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
            F.expr("sum(end - start) AS n_hit"),
        )
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, width: int, changed_words: int
) -> DataFrame:
    """Return ``spans``, ``n_hit`` and ``item_ids`` for each contaminated ``doc``."""
    if width < 1 or changed_words < 0 or (changed_words + 1) * width > window:
        raise ValueError(
            "a window must hold one more shingle, side by side, than it may have changed words"
        )
    items = benchmark.select(F.col("item_id").cast("string"), _extract_words()).where(
        "size(words) > 0"
    )
    with workspace(docs.sparkSession) as scratch:
        items = scratch.keep(
            items.distinct().withColumn("item", F.monotonically_increasing_id())
        )
        widths = sorted(
            items.agg(F.collect_set(F.least(F.size("words"), F.lit(width)))).first()[0]
        ) or [width]
        prefixes = scratch.keep(
            _build_window_prefixes(docs, items, widths, window, changed_words, scratch)
        )
        matches = scratch.keep(
            _find_window_matches(
                docs, prefixes.drop("item_id").distinct(), widths, window, scratch
            )
        )
        windows = prefixes.select("item_id", "words").distinct()
        matched_items = lookup_join(
            matches.select("doc", "words").distinct(), windows, "words", "inner"
        )
        item_ids = matched_items.groupBy("doc").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return truncate_lineage(_merge_spans(matches).join(item_ids, "doc"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    width: int = 3,
    changed_words: int = 0,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. A window is any
    ``window`` consecutive words of a benchmark item (``item_id``, ``text``); a shorter item is one window. A word
    counts as a hit if it falls within a window match. Full windows allow up to ``changed_words`` substitutions.
    ``hit_spans`` are word offsets with an exclusive end, and ``item_ids`` are sorted as strings. The
    shingle ``width`` only affects performance.

    A null text has no words, in either table, and an item without words matches nothing. An item with a null
    ID produces hits but is not listed. Duplicate items count once, and duplicate documents get the same result.
    Long texts are not truncated.
    """

    def build_hit_columns(hits: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(hits.n_hit, F.lit(0)),
            "hit_spans": F.coalesce(hits.spans, F.array()),
            "item_ids": F.coalesce(hits.item_ids, F.array()),
            "contaminated": hits.isNotNull(),
        }

    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    return with_lookup_columns(
        with_word_counts,
        _find_hits(docs, benchmark, window, width, changed_words),
        document_key(),
        build_hit_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    width: int = 3,
    changed_words: int = 0,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    hits = _find_hits(docs, benchmark, window, width, changed_words).select("doc")
    return lookup_join(docs, hits, document_key() == hits["doc"], "left_anti")

"""Passage deduplication using content-defined chunking over lines.

Chunk boundaries come from a rolling hash over a sliding *window* of line hashes. Because they
depend on content, a passage is split the same way wherever it appears.

Splitting only at selected hash values would merge a passage's edges with the surrounding lines and
miss most short passages. A chunk therefore also ends between two rolling hashes that are not
adjacent everywhere in the corpus. Adjacent chunks share their boundary line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.llm.columns import (
    bind,
    document_key,
    make_struct,
    prefix_scan,
    unique_column_name,
    text_or_empty,
)
from dinwatch.llm.joins import measured
from dinwatch.plans.lineage import staged

_BYTES_PER_SPAN = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: each hash covers ``window`` lines, and one in ``one_in`` starts a chunk.

    Blank lines are ignored. A line of more than ``paragraph_words`` words is treated as an
    unwrapped paragraph and forms a window on its own. Set it to None to disable this.
    """

    window: int = 2
    one_in: int = 8
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if self.window < 2 or self.one_in < 1:
            raise ValueError("window must be at least 2, and one_in at least 1")


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence in the corpus.

    Adds ``chunks_removed`` and ``chars_removed``. Occurrences are ordered by ``doc_id`` (nulls
    last), text digest and position, so duplicates within a text are also removed. Hashes only
    identify candidates: a chunk is removed when it matches an earlier one byte for byte.

    Lines are split on line feeds. Texts that are null, empty or shorter than a window are
    unchanged. A fully removed text becomes empty. Rows with the same ``doc_id`` and text count as
    one document: all are kept and get the same result. Other columns pass through.
    """
    key_col, spans_col, length_col = (
        unique_column_name(docs, stem) for stem in ("document", "removals", "length")
    )
    duplicates = _find_duplicate_occurrences(
        docs, find_repeated_spans(docs, config)
    ).toDF(key_col, spans_col)
    keyed = docs.withColumns(
        {key_col: document_key(), length_col: F.length(text_or_empty())}
    )
    cleaned_text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        _remove_spans(F.col(spans_col))
    )
    removal_counts = {
        "chunks_removed": F.coalesce(F.array_size(spans_col), F.lit(0)).cast("long"),
        "chars_removed": (F.col(length_col) - F.length(text_or_empty())).cast("long"),
    }
    deduplicated = keyed.join(duplicates, key_col, "left").withColumn(
        "text", cleaned_text
    )
    return deduplicated.withColumns(removal_counts).drop(key_col, spans_col, length_col)


def find_repeated_spans(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the ``spans`` of chunks with repeated rolling hashes, per affected ``document``."""
    doc_windows = docs.select(
        document_key().alias("document"), _rolling_hash_windows(config).alias("windows")
    )
    with staged(doc_windows) as staged_windows:
        windows = staged_windows.select("document", F.inline("windows"))
        # Each sum is a fixed-size fingerprint of an arbitrarily large set of corpus positions.
        hash_stats = windows.groupBy("rolling").agg(
            F.count("*").alias("count"),
            F.sum(F.hash("document", "first")).alias("places"),
            F.sum(F.hash("document", "next")).alias("next_places"),
        )
        repeated_hashes = measured(hash_stats.filter(F.col("count") > 1).drop("count"))
        window = F.struct("first", "last", "rolling", "places", "next_places")
        sorted_windows = F.sort_array(F.collect_set(window)).alias("shared")
        repeated_windows = (
            windows.join(repeated_hashes, "rolling")
            .groupBy("document")
            .agg(sorted_windows)
        )
        spans = repeated_windows.select(
            "document", _chunk_spans(F.col("shared"), config).alias("spans")
        )
        return measured(spans, F.size("spans") * _BYTES_PER_SPAN)


def fetch_chunks(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a ``(document, span, chunk)`` row for each span from ``find_repeated_spans``."""

    def extract_chunks(lines: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            chunk_lines = _slice_range(lines, span["first"], span["last"] + 1)
            return make_struct(span=span, chunk=F.array_join(chunk_lines, "\n"))

        return F.transform("spans", extract_chunk)

    keyed = docs.select(document_key().alias("document"), "text")
    return keyed.join(spans, "document").select(
        "document", F.inline(bind(_split_lines(), extract_chunks))
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _slice_range(items: Column, start: Column, end: Column) -> Column:
    return F.slice(items, start + 1, F.greatest(end - start, F.lit(0)))


def _fingerprint(line: Column) -> Column:
    return F.xxhash64(line)


def _rolling_hash_windows(config: ChunkingConfig) -> Column:
    """Return each window's ``rolling`` hash and its ``first`` and ``last`` line numbers.

    ``next`` is the first line of the following window, or ``first`` for a single-line window.
    """

    def describe_line(line: Column, line_number: Column) -> Column:
        is_paragraph = F.lit(False)
        if config.paragraph_words is not None:
            is_paragraph = line.rlike(
                rf"^\s*+(?:\S++\s++){{{config.paragraph_words}}}\S"
            )
        line_info = make_struct(
            number=line_number, hash=_fingerprint(line), is_paragraph=is_paragraph
        )
        return F.when(line.rlike(r"\S"), line_info)

    def build_windows(lines: Column) -> Column:
        def hash_window(index: Column, size: int) -> Column:
            window_lines = [lines[index + offset] for offset in range(size)]
            rolling_hash = F.xxhash64(*[line["hash"] for line in window_lines])
            first, second, last = (
                window_lines[offset]["number"] for offset in (0, min(1, size - 1), -1)
            )
            return make_struct(
                rolling=rolling_hash, first=first, last=last, next=second
            )

        def hash_multiline_window(line: Column, index: Column) -> Column:
            return F.when(
                index + config.window <= F.size(lines),
                hash_window(index, config.window),
            )

        def hash_paragraph(line: Column, index: Column) -> Column:
            return F.when(line["is_paragraph"], hash_window(index, 1))

        return F.array_compact(
            F.concat(
                F.transform(lines, hash_multiline_window),
                F.transform(lines, hash_paragraph),
            )
        )

    return bind(
        F.array_compact(F.transform(_split_lines(), describe_line)), build_windows
    )


def _chunk_spans(windows: Column, config: ChunkingConfig) -> Column:
    """Group a text's repeated windows into chunks and return their ``first`` and ``last`` lines."""

    def is_chunk_start(index: Column) -> Column:
        current = windows[index]
        previous = F.get(windows, index - 1)
        is_hash_boundary = F.pmod(current["rolling"], F.lit(config.one_in)) == 0
        return (
            (index == 0)
            | is_hash_boundary
            | (current["places"] != previous["next_places"])
        )

    def build_spans(starts: Column) -> Column:
        def build_span(start: Column, index: Column) -> Column:
            chunk_windows = _slice_range(
                windows, start, F.coalesce(F.get(starts, index + 1), F.size(windows))
            )
            return make_struct(
                first=windows[start]["first"], last=F.array_max(chunk_windows["last"])
            )

        return F.transform(starts, build_span)

    return bind(
        F.filter(F.sequence(F.lit(0), F.size(windows) - 1), is_chunk_start), build_spans
    )


def _find_duplicate_occurrences(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate ``spans`` that exactly match an earlier chunk.

    Grouping by the chunk text compares its bytes, and each task shuffles a given chunk only once.
    """
    earliest = F.min(F.struct("document", "span")).alias("first")
    first_occurrences = (
        fetch_chunks(docs, candidates).groupBy("chunk").agg(earliest).select("first.*")
    )
    occurrences = candidates.select("document", F.explode("spans").alias("span"))
    duplicates = occurrences.join(
        first_occurrences.hint("merge"), ["document", "span"], "left_anti"
    )
    spans = duplicates.groupBy("document").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return measured(spans, F.size("spans") * _BYTES_PER_SPAN)


def _remove_spans(spans: Column) -> Column:
    """Remove the given line spans from the text. Spans must be sorted and may overlap."""

    def join_remaining_lines(lines: Column, max_ends: Column) -> Column:
        def slice_gap(end: Column, index: Column) -> Column:
            return _slice_range(
                lines, F.coalesce(F.get(max_ends, index - 1) + 1, F.lit(0)), end
            )

        gaps = F.transform(F.array_append(spans["first"], F.size(lines)), slice_gap)
        return F.array_join(F.flatten(gaps), "\n")

    running_max = prefix_scan(spans["last"], F.greatest)
    return bind(
        _split_lines(),
        lambda lines: bind(
            running_max, lambda max_ends: join_remaining_lines(lines, max_ends)
        ),
    )

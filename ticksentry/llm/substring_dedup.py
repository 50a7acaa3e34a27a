"""Remove passages that are near-duplicates of text in an earlier document.

1. Compute the min-hashes of every long subsequence using compact windows, and drop those unique to one document.
2. Join each window only to the first document with its min-hash, never to all of them. Interval joins find the spans
   where enough hash functions match a single such source, and these candidates are verified shingle by shingle.
3. A span can match earlier documents yet remain unverified, because its true source is not the first document with its
   min-hashes. These unresolved spans get an exact search over progressively more documents that contain their rarest
   shingles. Spans that cannot have a source, such as the text around a common line, are pruned without generating pairs.

Only the words in *regions*, the spans with enough min-hashes shared with any document, are shuffled. Positions are word
offsets, and spans are half-open intervals from ``lo`` to ``hi``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    slice_batches_by_bytes,
    rebatch_by_key,
)
from ticksentry.llm.compact_windows import (
    PassageRule,
    find_matching_intervals,
    tokenize_and_hash,
    find_shared_windows,
)
from ticksentry.llm.corpus import LANE_ROWS, doc_id, sanitized_text
from ticksentry.llm.passages import (
    choose_probes,
    min_shared_fraction,
    find_shared_passages,
)
from ticksentry.llm.words import Words, caseless, to_code_points, hash_shingles
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join, salted_join
from ticksentry.schemas import DOUBLE, LONG, STRING, build_schema
from ticksentry.workspace import Snapshot, materialize

# Initial number of documents checked per shingle for unresolved spans, and the factor it grows by on each pass.
FIRST_HOLDERS, HOLDER_GROWTH = 8, 16
_TEXT_KEY = ["doc", "text_hash"]
_SPAN_KEY = [*_TEXT_KEY, "lo", "hi"]
_SOURCE_COLUMNS = ["source", "source_hash", "source_id"]
_PASSAGES_SCHEMA = build_schema(
    **dict.fromkeys([*_TEXT_KEY, *_SOURCE_COLUMNS, "lo", "hi", "source_word"], LONG),
    similarity=DOUBLE,
)
_INTERVALS_SCHEMA = build_schema(
    doc=LONG, lo=LONG, hi=LONG, source=LONG, source_lo=LONG, source_hi=LONG
)
_WORD_BYTES = 4


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    """Add the sort key ``doc`` (the id, or a very large value if null) and ``text_hash`` to distinguish texts sharing an id."""
    hashed_df = docs.select(doc_id(), sanitized_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    return hashed_df.withColumn(
        "doc", F.coalesce("doc_id", F.shiftrightunsigned("text_hash", 2) + (1 << 62))
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the length of each list and the flattened structs as a record batch."""
    return lists.value_lengths().fill_null(
        0
    ).to_numpy(), pa.RecordBatch.from_struct_array(lists.flatten())


def _merge_window_intervals(
    windows: pa.RecordBatch, group_cols: list[str], margin: int, rule: PassageRule
) -> pa.RecordBatch:
    """Return the spans in each group where enough windows match. ``windows`` must be sorted by ``group_cols``.

    When grouping by ``source``, each span also includes the range to search in that source.
    """
    columns = {name: windows[name].to_numpy() for name in windows.schema.names}
    group_offsets = run_offsets(*(columns[name] for name in group_cols))
    origin = (2 * lengths_to_run_ids(np.diff(group_offsets)) + 1) << 31
    lo, hi = find_matching_intervals(columns, origin, rule, margin)
    first_row = group_offsets[lo >> 32]
    spans = {name: columns[name][first_row] for name in group_cols}
    spans |= {
        "lo": np.maximum(lo - origin[first_row], 0),
        "hi": hi - origin[first_row] + rule.shingle_words - 1,
    }
    if "source" in group_cols:
        span_idx = np.searchsorted(lo, origin + columns["at"], "right") - 1
        in_span = origin + columns["at"] < np.append(hi, 0)[span_idx]
        span_idx = span_idx[in_span]
        shift = (columns["source_at"] - columns["at"])[in_span]
        min_shift = np.full(len(lo), 1 << 30, np.int32)
        max_shift = np.full(len(lo), -(1 << 30), np.int32)
        np.minimum.at(min_shift, span_idx, shift)
        np.maximum.at(max_shift, span_idx, shift)
        spans["source_lo"] = spans["lo"] + np.minimum(min_shift, max_shift)
        spans["source_hi"] = spans["hi"] + np.maximum(min_shift, max_shift)
    return pa.record_batch(
        {
            name: spans.get(name, pa.nulls(len(lo), pa.int64()))
            for name in _INTERVALS_SCHEMA.names
        }
    )


def _map_doc_groups(
    windows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    sorted_df = (
        windows.drop("key", "leading").repartition("doc").sortWithinPartitions("doc")
    )
    return sorted_df.mapInArrow(
        lambda batches: map(func, rebatch_by_key(batches, "doc")), schema
    )


def _find_matching_spans(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return matching spans labeled by ``kind``: those that match any documents (``region``), earlier documents
    (``late``) or a single earlier document (``candidate``)."""

    def merge_intervals(batch: pa.RecordBatch) -> pa.RecordBatch:
        late_windows = batch.filter(pc.less(batch["source"], batch["doc"]))
        sorted_by_source = late_windows.take(
            np.lexsort([late_windows["source"], late_windows["doc"]])
        )
        spans_by_kind = {
            "region": _merge_window_intervals(batch, ["doc"], rule.span, rule),
            "late": _merge_window_intervals(late_windows, ["doc"], 0, rule),
            "candidate": _merge_window_intervals(
                sorted_by_source, ["doc", "source"], rule.span, rule
            ),
        }
        return pa.concat_batches(
            rows.append_column("kind", pa.repeat(kind, len(rows)))
            for kind, rows in spans_by_kind.items()
        )

    leaders = windows.filter(F.col("leading")).select(
        "key", F.struct("source", "source_at").alias("leader")
    )
    with_leader = lookup_join(
        windows, materialize(leaders.distinct()), ["key"], salt_by=["doc"], how="left"
    )
    with_source = with_leader.withColumns(
        {name: F.coalesce(name, f"leader.{name}") for name in ("source", "source_at")}
    )
    return _map_doc_groups(
        with_source.drop("leader"),
        merge_intervals,
        build_schema(_INTERVALS_SCHEMA, kind=STRING),
    )


def _extract_regions(texts: DataFrame, region_spans: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each span, with the position of its first word as ``origin``."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            (words, hashes), (counts, spans) = tokenize_and_hash(
                batch["text"]
            ), _flatten_struct_lists(batch["spans"])
            row_idx = lengths_to_run_ids(counts)
            lo = spans["lo"].to_numpy()
            lengths = np.maximum(
                np.minimum(spans["hi"].to_numpy(), np.diff(words.offsets)[row_idx])
                - lo,
                0,
            )
            span_words = to_binary_array(
                hashes[concat_ranges(words.offsets[row_idx] + lo, lengths)],
                lengths_to_offsets(lengths),
            )
            yield batch.select([*_TEXT_KEY, "doc_id"]).take(row_idx).append_column(
                "origin", lo
            ).append_column("words", span_words)

    spans_per_doc = region_spans.groupBy("doc").agg(
        F.collect_list(F.struct("lo", "hi")).alias("spans")
    )
    texts_with_spans = lookup_join(
        texts, spans_per_doc, ["doc"], salt_by=["text_hash"], sized_as=region_spans
    )
    regions = texts_with_spans.mapInArrow(
        extract_words,
        "doc long, text_hash long, doc_id long, origin long, words binary",
    )
    return regions.dropDuplicates([*_TEXT_KEY, "origin"])


def _overlaps_region(lo: Column, hi: Column) -> Column:
    return (hi > F.col("origin")) & (
        lo < F.col("origin") + F.length("words") / _WORD_BYTES
    )


def _slice_region(lo_col: str, hi_col: str) -> Column:
    """Return a region's words from ``lo_col`` up to ``hi_col``, clipped to its bounds, with their start position."""
    start = F.greatest(lo_col, "origin")
    num_bytes = F.least((F.col(hi_col) - start) * _WORD_BYTES, F.length("words"))
    words = F.substring(
        "words",
        ((start - F.col("origin")) * _WORD_BYTES + 1).cast("int"),
        num_bytes.cast("int"),
    )
    return F.struct(start.alias("origin"), words.alias("words"))


def _iter_excerpt_shingles(
    excerpts: pa.RecordBatch, rule: PassageRule
) -> Iterator[tuple[int, np.ndarray]]:
    for origin, words in zip(excerpts["origin"].to_pylist(), excerpts["words"]):
        yield origin, hash_shingles(
            np.frombuffer(words.as_buffer(), np.uint32), rule.shingle_words
        )


def _verify_candidates(
    candidates: DataFrame, regions: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the passages within the candidate spans that are near-duplicates of their sources."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                _iter_excerpt_shingles(
                    pa.RecordBatch.from_struct_array(batch[side]), rule
                )
                for side in ("own", "other")
            )
            matches = [
                (
                    row_idx,
                    origin + lo,
                    origin + hi + rule.shingle_words - 1,
                    source_origin + source_lo,
                    similarity,
                )
                for row_idx, (
                    (origin, shingles),
                    (source_origin, source_shingles),
                ) in enumerate(zip(*sides))
                for lo, hi, source_lo, similarity in find_shared_passages(
                    shingles, source_shingles, rule
                )
            ]
            if matches:
                row_indices, *match_columns = map(np.array, zip(*matches))
                keys = batch.select([*_TEXT_KEY, *_SOURCE_COLUMNS]).take(row_indices)
                yield pa.record_batch(
                    [*keys.columns, *match_columns], _PASSAGES_SCHEMA.names
                )

    queries = lookup_join(regions, candidates, ["doc"], salt_by=["origin"]).filter(
        _overlaps_region(F.col("lo"), F.col("hi"))
    )
    queries = queries.select(
        *_TEXT_KEY,
        "source",
        "source_lo",
        "source_hi",
        _slice_region("lo", "hi").alias("own"),
    )
    sources = regions.withColumnsRenamed(
        dict(zip([*_TEXT_KEY, "doc_id"], _SOURCE_COLUMNS))
    )
    pairs = salted_join(
        queries,
        sources,
        ["source"],
        salt_by=["doc"],
        lane_rows=LANE_ROWS,
        keyed_as=candidates,
    )
    pairs = pairs.filter(_overlaps_region(F.col("source_lo"), F.col("source_hi")))
    pairs = pairs.select(
        *_TEXT_KEY,
        *_SOURCE_COLUMNS,
        "own",
        _slice_region("source_lo", "source_hi").alias("other"),
    )
    return materialize(pairs.mapInArrow(verify_pairs, _PASSAGES_SCHEMA))


def _find_uncovered_spans(
    spans: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the parts of ``spans`` that no passage covers and that are long enough to contain one."""
    end_sentinel = F.lit(1 << 40)
    covered = passages.select(_SPAN_KEY).union(
        spans.select(*_TEXT_KEY, end_sentinel, end_sentinel)
    )
    prev_max_hi = F.max("hi").over(
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("lo")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = covered.select(
        *_TEXT_KEY,
        F.coalesce(prev_max_hi, F.lit(0)).alias("gap_lo"),
        F.col("lo").alias("gap_hi"),
    )
    uncovered = spans.join(gaps, _TEXT_KEY).withColumns(
        {"lo": F.greatest("lo", "gap_lo"), "hi": F.least("hi", "gap_hi")}
    )
    return uncovered.filter(F.col("hi") - F.col("lo") >= rule.min_words).select(
        _SPAN_KEY
    )


def _span_contains_shingle(rule: PassageRule) -> Column:
    return F.col("at").between(F.col("lo"), F.col("hi") - rule.shingle_words)


def _find_related_regions(
    unresolved_spans: DataFrame,
    windows: DataFrame,
    regions: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return the region slices sharing enough min-hashes with unresolved spans: the spans themselves and all their sources."""
    keys = unresolved_spans.select(F.explode("keys").alias("key"))
    matching_windows = lookup_join(
        windows.drop("source", "source_at"),
        keys,
        ["key"],
        salt_by=["doc"],
        how="left_semi",
    )
    spans = _map_doc_groups(
        matching_windows,
        lambda batch: _merge_window_intervals(batch, ["doc"], 0, rule),
        _INTERVALS_SCHEMA,
    )
    related = lookup_join(regions, materialize(spans), ["doc"], salt_by=["origin"])
    related = related.filter(_overlaps_region(F.col("lo"), F.col("hi")))
    return related.select(
        *_TEXT_KEY, "doc_id", _slice_region("lo", "hi").alias("part")
    ).select(*_TEXT_KEY, "doc_id", "part.*")


def _explode_shingles(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Return one row per ``shingle`` with its position ``at``. Only its first occurrence in a region has ``last_at`` set."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, column="words"):
            origins, hashes = zip(*_iter_excerpt_shingles(batch, rule))
            counts = np.array([len(region) for region in hashes])
            row_idx = lengths_to_run_ids(counts)
            positions = concat_ranges(np.array(origins), counts)
            shingles = np.concatenate(hashes).view(np.int64)
            order = np.argsort(shingles, kind="stable")
            last_positions = np.full(len(positions), -1)
            group_offsets = run_offsets(shingles[order], row_idx[order])
            last_positions[order[group_offsets[:-1]]] = positions[
                order[group_offsets[1:] - 1]
            ]
            columns = [
                *batch.select(_TEXT_KEY).take(row_idx).columns,
                shingles,
                positions,
                pa.array(last_positions, mask=last_positions < 0),
            ]
            yield pa.record_batch(columns, [*_TEXT_KEY, "shingle", "at", "last_at"])

    return regions.mapInArrow(
        explode_batches, "doc long, text_hash long, shingle long, at long, last_at long"
    )


def _select_probe_shingles(
    shared_shingles: DataFrame, limit: int, rule: PassageRule
) -> DataFrame:
    """Select the shingles to search by, given one row per unresolved-span shingle that also occurs in an earlier document."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts, shingles = _flatten_struct_lists(batch["known"])
            positions, frequencies, offsets = (
                shingles["at"].to_numpy(),
                shingles["holders"].to_numpy(),
                lengths_to_offsets(counts),
            )
            probe_idx = [
                a + choose_probes(positions[a:b], frequencies[a:b], limit, rule)
                for a, b in zip(offsets, offsets[1:])
            ]
            probe_idx = np.concatenate(probe_idx)
            columns = (
                batch.select(_SPAN_KEY)
                .take(lengths_to_run_ids(counts)[probe_idx])
                .columns
                + shingles.take(probe_idx).columns
            )
            yield pa.record_batch(columns, [*_SPAN_KEY, *shingles.schema.names])

    sorted_shingles = F.sort_array(F.collect_list(F.struct("at", "holders", "shingle")))
    shingles_per_span = shared_shingles.groupBy(_SPAN_KEY).agg(
        sorted_shingles.alias("known")
    )
    eligible_spans = shingles_per_span.filter(
        F.size("known") >= math.floor(min_shared_fraction(rule) * rule.span)
    )
    return eligible_spans.mapInArrow(
        select_probes,
        "doc long, text_hash long, lo long, hi long, at long, holders long, shingle long",
    )


def _find_probe_candidates(
    probes: DataFrame, occurrences: DataFrame, limit: int, rule: PassageRule
) -> DataFrame:
    """Generate candidates from the earlier documents containing each probe, sampling early ones if it has over ``limit``."""
    probe_shingles = probes.select("shingle", "holders").distinct()
    postings = lookup_join(
        occurrences.dropna(),
        probe_shingles,
        ["shingle"],
        salt_by=["doc"],
        sized_as=probes,
    )
    bucket = F.when(F.col("holders") <= limit, F.xxhash64(*_TEXT_KEY, "at")).otherwise(
        F.pmod(F.xxhash64("doc"), limit)
    )
    posting = F.struct(F.col("doc").alias("source"), "at", "last_at")
    sampled_postings = (
        postings.groupBy("shingle", bucket)
        .agg(F.min(posting).alias("first"))
        .select("shingle", "first.*")
    )
    queries = probes.groupBy("doc", "lo", "hi", "shingle").agg(
        F.max(F.col("at") - F.col("lo")).alias("before"),
        F.max(F.col("hi") - F.col("at")).alias("after"),
    )
    pairs = salted_join(
        queries,
        sampled_postings,
        ["shingle"],
        salt_by=["doc"],
        lane_rows=LANE_ROWS,
        keyed_as=probes,
    )
    return (
        pairs.filter(F.col("source") < F.col("doc"))
        .groupBy("doc", "lo", "hi", "source")
        .agg(
            F.min(F.col("at") - F.col("before") - rule.span).alias("source_lo"),
            F.max(F.col("last_at") + F.col("after") + rule.span).alias("source_hi"),
        )
    )


def _search_unresolved_spans(
    unresolved_spans: DataFrame,
    passages: DataFrame,
    regions: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return ``passages`` plus those found in the unresolved spans. Each pass drops the shingles it searched exhaustively."""
    occurrences = materialize(_explode_shingles(regions, rule))
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("last_at").alias("holders"), F.min("doc").alias("earliest")
    )
    span_shingles = lookup_join(
        occurrences, unresolved_spans, _TEXT_KEY, salt_by=["at"]
    ).filter(_span_contains_shingle(rule))
    repeated_shingles = shingle_stats.filter("holders > 1")
    shared_shingles = salted_join(
        span_shingles,
        repeated_shingles,
        ["shingle"],
        salt_by=["doc"],
        lane_rows=LANE_ROWS,
        keyed_as=occurrences,
    )
    shared_shingles = materialize(
        shared_shingles.filter(F.col("earliest") < F.col("doc"))
    )
    pending_shingles = shared_shingles
    limit = FIRST_HOLDERS
    while not (
        probes := materialize(_select_probe_shingles(pending_shingles, limit, rule))
    ).isEmpty():
        passages = passages.union(
            _verify_candidates(
                materialize(_find_probe_candidates(probes, occurrences, limit, rule)),
                regions,
                rule,
            )
        )
        exceeds_limit = F.col("holders") > limit
        unresolved_spans = _find_uncovered_spans(
            probes.filter(exceeds_limit).select(_SPAN_KEY).distinct(), passages, rule
        )
        pending_shingles = (
            shared_shingles.filter(exceeds_limit)
            .drop("lo", "hi")
            .join(unresolved_spans, _TEXT_KEY)
            .filter(_span_contains_shingle(rule))
        )
        limit *= HOLDER_GROWTH
    return passages


def _find_unresolved_spans(
    late_spans: DataFrame, passages: DataFrame, windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the uncovered parts of ``late_spans`` that still have enough shared min-hashes, listed in ``keys``."""
    span_windows = lookup_join(
        windows,
        materialize(_find_uncovered_spans(late_spans, passages, rule)),
        ["doc"],
        salt_by=["key"],
    )
    span_windows = span_windows.filter(
        (F.col("at") + F.col("ties") >= F.col("lo")) & (F.col("at") < F.col("hi"))
    )
    return (
        span_windows.groupBy(_SPAN_KEY)
        .agg(F.collect_set("key").alias("keys"))
        .filter(F.size("keys") >= rule.min_agreeing)
    )


def _find_repeated_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    with (
        Snapshot(find_shared_windows(texts.select("doc", "text"), rule)) as windows,
        Snapshot(_find_matching_spans(windows, rule)) as spans,
        Snapshot(_extract_regions(texts, spans.filter("kind = 'region'"))) as regions,
    ):
        passages = _verify_candidates(spans.filter("kind = 'candidate'"), regions, rule)
        late_spans = (
            spans.filter("kind = 'late'")
            .join(regions.select(_TEXT_KEY).distinct(), "doc")
            .select(_SPAN_KEY)
        )
        unresolved_spans = materialize(
            _find_unresolved_spans(late_spans, passages, windows, rule)
        )
        related_snapshot = Snapshot(
            _find_related_regions(unresolved_spans, windows, regions, rule)
        )
    with related_snapshot as related_regions:
        return _search_unresolved_spans(
            unresolved_spans.drop("keys"), passages, related_regions, rule
        )


def _strip_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the passages from each text and convert their word offsets to code point offsets."""
    counts, passages = _flatten_struct_lists(batch["passages"])
    affected_rows = np.flatnonzero(counts)
    words = Words.of(*to_code_points(batch["text"].take(affected_rows), caseless))
    text_idx = lengths_to_run_ids(counts[affected_rows])
    lo, hi = (
        words.offsets[text_idx] + passages[bound].to_numpy() for bound in ("lo", "hi")
    )
    starts = words.starts[lo] - words.text_starts[text_idx]
    ends = words.ends[hi - 1] - words.text_starts[text_idx]
    texts = batch["text"].to_pylist()
    offsets = lengths_to_offsets(counts)
    for row_idx, first, stop in zip(
        affected_rows, offsets[affected_rows], offsets[affected_rows + 1]
    ):
        texts[row_idx] = "".join(
            texts[row_idx][a:b]
            for a, b in zip([0, *ends[first:stop]], [*starts[first:stop], None])
        )
    spans = (
        passages.drop_columns(["lo", "hi"])
        .add_column(0, "end", ends)
        .add_column(0, "start", starts)
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.string()),
        "removed_words": np.diff(
            lengths_to_offsets(hi - np.maximum(lo, np.append(0, hi)[:-1]))[offsets]
        ),
        "shares_passage": pc.or_(
            batch["is_source"].fill_null(False), pa.array(counts > 0)
        ),
        "passages": to_list_array(spans.to_struct_array(), offsets),
    }
    return pa.record_batch(columns)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that are near-duplicates of a passage in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``removed_words``, ``shares_passage`` (true
    if the row had a passage removed or is the source of one), the removed ``passages`` and their distinct
    ``source_ids``. Each passage has its ``start`` and ``end`` in code points of the original text, the ``source_id``
    and ``source_word`` where it matched, and the verified ``similarity``. Passages may overlap. No retained run of
    ``min_words`` consecutive words is an exact duplicate of text in an earlier document.

    Null text is treated as empty. Rows with the same id are not compared with each other, and a text is not compared
    with itself. Duplicate rows get the same result. Rows with a null id are ranked above 2^62 by text hash. Empty input
    produces empty output, and other columns are ignored.
    """
    texts = _with_doc_keys(docs)
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy(
        "lo", F.desc("hi"), F.desc("similarity"), "source_id", "source_word"
    )
    prev_max_hi = F.coalesce(
        F.max("hi").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    passages = _find_repeated_passages(texts, rule)
    maximal_passages = passages.withColumn("reached", prev_max_hi).filter(
        F.col("hi") > F.col("reached")
    )
    passage = F.struct("lo", "hi", "source_id", "source_word", "similarity")
    sources = passages.selectExpr(
        "source AS doc", "source_hash AS text_hash", "true AS is_source"
    )
    passages_per_text = (
        union_by_name(
            maximal_passages.select(*_TEXT_KEY, passage.alias("passage")), sources
        )
        .groupBy(_TEXT_KEY)
        .agg(
            F.sort_array(F.collect_list("passage")).alias("passages"),
            F.bool_or("is_source").alias("is_source"),
        )
    )
    annotated_df = lookup_join(
        texts,
        passages_per_text,
        _TEXT_KEY,
        salt_by=["doc"],
        how="left",
        sized_as=passages,
    )
    deduplicated_df = annotated_df.mapInArrow(
        lambda batches: map(_strip_passages, slice_batches_by_bytes(batches)),
        "doc_id long, text string, removed_words long, shares_passage boolean,"
        " passages array<struct<start: long, end: long, source_id: long, source_word: long, similarity: double>>",
    )
    return deduplicated_df.withColumn(
        "source_ids", F.array_distinct("passages.source_id")
    )

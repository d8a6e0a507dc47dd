"""Exact substring deduplication using suffix arrays over a prefix-free parse.

No phrase is longer than the match length (see `phrases`), so two suffixes with a common prefix of
that length start in phrases with the same closing trigger. The corpus-wide suffix sort can
therefore be split into independent partitions:

1. Phrase fingerprints are shuffled by trigger. A phrase is unique if its trigger occurs once, and
   repeated if its whole context occurs more than once. Neither case requires rereading the text.
2. For the remaining phrases, at the boundaries of repeats, one representative of each context is
   fetched. Each bucket of triggers combines the suffix arrays of its dictionary and its parse, and
   compares adjacent suffixes.
3. A skewed trigger, with too many contexts for one task, is exploded into individual suffixes. Each
   is shuffled by a fingerprint of its leading bytes, so it is grouped only with its matches.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.frames import alias_columns, union_all
from vendaval.llm import arrays, phrases, tables
from vendaval.llm.tables import DOCUMENT_KEY
from vendaval.session import shuffle_partitions

# Limits on the bytes a task parses and the contexts it extracts at a time, for any document length.
PARSE_BYTES = 2 << 20
CONTEXTS_PER_BATCH = 8_192

_LOCATION_SCHEMA = "key_id long, key_text long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = 200,
    *,
    whole_characters: bool = False,
    contexts_per_task: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `match_bytes` that occurs more than once.

    Returns every input row with `kept`, the remaining UTF-8 bytes, and `spans`, the maximal
    removed ranges as byte offsets (`end` exclusive). All occurrences are removed, including the
    first. Matches may overlap or occur within one document, but never cross document boundaries.
    With `whole_characters`, spans are extended to character boundaries so `kept` is valid UTF-8.

    Null text is treated as empty. Duplicate rows match each other like any other repeated text, and
    ids may be null or non-unique. `contexts_per_task` bounds memory and does not affect the result.
    Equal 128-bit fingerprints are assumed to mean equal bytes.
    """
    if match_bytes < 2 * phrases.GRAM_BYTES:
        raise ValueError(f"match_bytes must be at least {2 * phrases.GRAM_BYTES}")
    key = tables.document_key(id_column, text_column)
    partitions = shuffle_partitions(docs.sparkSession)
    parsed = docs.select(
        *alias_columns(key), F.col(text_column).alias("text")
    ).mapInArrow(
        partial(_parse_texts, match_bytes=match_bytes, partitions=partitions),
        f"{_LOCATION_SCHEMA}, route long, repeated boolean, head long, context long, crowded boolean",
    )
    classified = tables.store(_classify_phrases(parsed, contexts_per_task))

    # All three joins use the same columns of `rows`, so Spark shuffles the texts only once.
    rows = tables.wrap_columns(docs, key)

    def join_phrases(category: str) -> DataFrame:
        selected = classified.filter(F.size(category) > 0).select(
            *DOCUMENT_KEY, F.col(category).alias("phrases")
        )
        return rows.join(selected, DOCUMENT_KEY)

    fetch_contexts = partial(_extract_contexts, text_column=text_column)
    contexts = join_phrases("to_sort").mapInArrow(
        fetch_contexts, f"{_LOCATION_SCHEMA}, head long, bytes binary"
    )
    suffixes = join_phrases("to_split").mapInArrow(
        lambda batches: _fingerprint_suffixes(fetch_contexts(batches), match_bytes),
        f"{_LOCATION_SCHEMA}, route long, repeated boolean, check long",
    )
    num_buckets = tables.bucket_count(
        docs, tables.sum_column(classified, F.size("to_sort")), contexts_per_task
    )
    matches = union_all(
        [
            classified.select(*DOCUMENT_KEY, F.inline("repeated")).drop("head"),
            _find_adjacent_suffix_matches(contexts, num_buckets, match_bytes),
            _filter_duplicate_keys(suffixes, ["route", "check"], F.col("repeated")),
        ]
    )
    spans = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    cleaned = _make_span_remover(whole_characters)(
        f"row.{text_column}", F.sort_array("spans")
    )
    result = rows.join(spans, DOCUMENT_KEY, "left").withColumn("cut", cleaned)
    return tables.unwrap_columns(
        result, {"kept": F.col("cut.kept"), "spans": F.col("cut.spans")}
    )


def _parse_texts(
    batches: Iterable[pa.RecordBatch], match_bytes: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per phrase, with its trigger fingerprint as the shuffle key (`route`).

    If a trigger has more than its fair share of contexts, they are flagged as skewed (`crowded`)
    and their keys are salted. One marker row keeps the unsalted key, to propagate the flag to
    phrases with the same trigger in other batches.
    """
    for batch in arrays.slice_text_batches(batches):
        data = arrays.unpack_binary(batch["text"], np.uint8)
        text_offsets = arrays.lengths_to_offsets(arrays.byte_lengths(batch["text"]))
        for chunk_start in range(0, len(data), PARSE_BYTES):
            grams = phrases.rolling_grams(
                data[chunk_start : chunk_start + PARSE_BYTES + match_bytes - 1]
            )
            lengths = np.diff(np.clip(text_offsets - chunk_start, 0, len(grams)))
            parsed = phrases.parse(grams, lengths, match_bytes)
            shuffle_key, context = phrases.fingerprint_phrases(
                grams, parsed, match_bytes
            )

            occurrences, is_representative = arrays.count_occurrences(context)
            shuffle_key = shuffle_key[is_representative]
            context = context[is_representative]
            context_counts, is_marker = arrays.count_occurrences(shuffle_key)
            is_skewed = context_counts > arrays.fair_share(len(shuffle_key), partitions)
            shuffle_key = np.where(
                is_skewed & ~is_marker,
                arrays.chain_hash(shuffle_key, context),
                shuffle_key,
            )
            representatives = {
                "route": shuffle_key.view(np.int64),
                "repeated": occurrences[is_representative] > 1,
                "head": parsed.head[is_representative],
                "context": context.view(np.int64),
                "crowded": is_skewed,
            }
            shift = chunk_start - text_offsets[parsed.text]
            locations = (parsed.text, parsed.start + shift, parsed.end + shift)
            yield from _emit_representatives_and_duplicates(
                batch, locations, is_representative, representatives
            )


def _classify_phrases(parsed: DataFrame, contexts_per_task: int) -> DataFrame:
    """Collect each document's phrases into `repeated`, `to_sort` and `to_split` arrays."""
    by_trigger = Window.partitionBy("route")
    by_context = by_trigger.orderBy("context")
    context = F.col("context")
    is_representative = F.col("example")
    is_skewed = F.col("crowded")
    matches_previous = context.eqNullSafe(F.lag(context).over(by_context))
    matches_next = context.eqNullSafe(F.lead(context).over(by_context))
    context_count = F.count_if(is_representative).over(by_trigger)
    classified = (
        _filter_duplicate_keys(parsed, ["route"], F.col("repeated") | is_skewed)
        .withColumns(
            {
                "example": ~matches_previous,
                "repeated": F.col("repeated") | matches_previous | matches_next,
            }
        )
        .withColumns(
            {
                "crowded": F.bool_or(is_skewed).over(by_trigger)
                | (context_count > contexts_per_task),
                "undecided": (context_count > 1)
                & ~F.bool_and("repeated").over(by_trigger),
            }
        )
    )
    categories = {
        "repeated": F.col("repeated"),
        "to_sort": is_representative & ~is_skewed & F.col("undecided"),
        "to_split": is_representative & is_skewed,
    }
    phrase = F.struct("start", "end", "head")
    return classified.groupBy(*DOCUMENT_KEY).agg(
        *(
            F.collect_set(F.when(condition, phrase)).alias(name)
            for name, condition in categories.items()
        )
    )


def _filter_duplicate_keys(
    df: DataFrame, keys: list[str], is_known_duplicate: Column
) -> DataFrame:
    """Keep rows whose keys occur more than once or for which `is_known_duplicate` is true."""
    flagged = df.withColumn("met", F.count("*").over(Window.partitionBy(*keys)) > 1)
    return flagged.filter(F.col("met") | is_known_duplicate).drop("met")


def _find_adjacent_suffix_matches(
    contexts: DataFrame, num_buckets: int, match_bytes: int
) -> DataFrame:
    """Return the span of each context covered by suffixes that match a suffix array neighbour."""

    def compare_adjacent_suffixes(bucket: pa.Table) -> pa.Table:
        order = phrases.suffix_order(
            arrays.unpack_binary(bucket["bytes"], np.uint8),
            arrays.byte_lengths(bucket["bytes"]),
            bucket["head"].to_numpy(),
            match_bytes,
        )
        pairs = np.flatnonzero(order.shared >= match_bytes)
        matched = np.concatenate([pairs, pairs + 1])
        min_offset = np.full(len(bucket), match_bytes)
        max_offset = np.full(len(bucket), -1)
        np.minimum.at(min_offset, order.context[matched], order.offset[matched])
        np.maximum.at(max_offset, order.context[matched], order.offset[matched])
        start = bucket["start"].to_numpy()
        span = {"start": start + min_offset, "end": start + max_offset + match_bytes}
        return pa.table({name: bucket[name] for name in DOCUMENT_KEY} | span).filter(
            max_offset >= 0
        )

    position = (F.col("head") + 1).cast("int")
    trigger = F.substring("bytes", position, phrases.trigger_width(match_bytes))
    bucketed = contexts.withColumn(
        "bucket", F.pmod(F.xxhash64(trigger), F.lit(num_buckets))
    )
    return bucketed.groupBy("bucket").applyInArrow(
        compare_adjacent_suffixes, _LOCATION_SCHEMA
    )


def _extract_contexts(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield the context bytes for each phrase in a document's `phrases` column."""
    field_path = text_column.split(".")
    text_batches = (
        batch.append_column("text", pc.struct_field(batch["row"], field_path))
        for batch in batches
    )
    for batch in arrays.slice_text_batches(
        map(_keep_first_and_last_duplicates, text_batches)
    ):
        data = arrays.unpack_binary(batch["text"], np.uint8)
        text_offsets = arrays.lengths_to_offsets(arrays.byte_lengths(batch["text"]))
        row_indices = arrays.lengths_to_run_ids(
            batch["phrases"].value_lengths().to_numpy()
        )
        fields = [
            row_indices,
            *(field.to_numpy() for field in batch["phrases"].flatten().flatten()),
        ]
        for offset in range(0, len(row_indices), CONTEXTS_PER_BATCH):
            row, start, end, head = (
                field[offset : offset + CONTEXTS_PER_BATCH] for field in fields
            )
            content = data[arrays.ragged_range(text_offsets[row] + start, end - start)]
            context = {
                "head": head,
                "bytes": arrays.pack_binary(
                    content, arrays.lengths_to_offsets(end - start)
                ),
            }
            yield pa.record_batch(_location_columns(batch, row, start, end) | context)


def _keep_first_and_last_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first and last row per document key; two copies are enough to detect a repeat."""
    keys = arrays.chain_hash(
        *(batch[name].to_numpy().view(np.uint64) for name in DOCUMENT_KEY)
    )
    return batch.filter(
        arrays.count_occurrences(keys)[1]
        | arrays.count_occurrences(keys[::-1])[1][::-1]
    )


def _fingerprint_suffixes(
    contexts: Iterable[pa.RecordBatch], match_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per suffix starting in a context's head, keyed by its first `match_bytes`."""
    for batch in contexts:
        grams = phrases.rolling_grams(arrays.unpack_binary(batch["bytes"], np.uint8))
        lengths = arrays.byte_lengths(batch["bytes"])
        row = arrays.lengths_to_run_ids(lengths - match_bytes + 1)
        offset = arrays.ragged_range(np.zeros_like(lengths), lengths - match_bytes + 1)
        starts = arrays.lengths_to_offsets(lengths)[row] + offset
        shuffle_key, check_hash = (
            phrases.fingerprints(grams, starts, match_bytes, seed) for seed in (0, 1)
        )
        occurrences, is_representative = arrays.count_occurrences(shuffle_key)
        representatives = {
            "route": shuffle_key[is_representative].view(np.int64),
            "repeated": occurrences[is_representative] > 1,
            "check": check_hash[is_representative].view(np.int64),
        }
        start = batch["start"].to_numpy()[row] + offset
        locations = (row, start, start + match_bytes)
        yield from _emit_representatives_and_duplicates(
            batch, locations, is_representative, representatives
        )


def _emit_representatives_and_duplicates(
    batch: pa.RecordBatch,
    locations: tuple[np.ndarray, np.ndarray, np.ndarray],
    is_representative: np.ndarray,
    representatives: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per representative and one per run of duplicates, given ascending `locations`.

    This acts as a map-side combine: duplicates are already known to be repeated and need no further
    comparison. Each run therefore gets its own shuffle key, and only one representative of a value
    is emitted per batch, however often the value repeats.
    """
    yield pa.record_batch(
        _location_columns(batch, *(column[is_representative] for column in locations))
        | representatives
    )

    row, start, end = (column[~is_representative] for column in locations)
    run_starts = arrays.run_starts(
        row, np.cumsum(is_representative)[~is_representative]
    )
    spans = _location_columns(
        batch, row[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)
    )
    shuffle_key = reduce(
        arrays.chain_hash, (column.view(np.uint64) for column in spans.values())
    )
    defaults = {
        name: np.zeros(len(run_starts), column.dtype)
        for name, column in representatives.items()
    }
    overrides = {
        "route": shuffle_key.view(np.int64),
        "repeated": np.ones(len(run_starts), bool),
    }
    yield pa.record_batch(spans | defaults | overrides)


def _location_columns(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    keys = {name: batch[name].to_numpy()[row] for name in DOCUMENT_KEY}
    return keys | {"start": start, "end": end}


def _make_span_remover(whole_characters: bool):
    """Build a UDF that merges sorted, overlapping spans and removes them from a text.

    The UDF returns the remaining bytes and the merged spans.
    """

    def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
        if not len(starts):
            return {"kept": text, "spans": []}
        if whole_characters:
            boundaries = np.flatnonzero(
                np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
            )
            starts = boundaries[np.searchsorted(boundaries, starts, "right") - 1]
            ends = boundaries[np.searchsorted(boundaries, ends)]
        run_starts = np.flatnonzero(
            starts > np.concatenate([[-1], np.maximum.accumulate(ends)[:-1]])
        )
        starts, ends = (
            starts[run_starts].tolist(),
            np.maximum.reduceat(ends, run_starts).tolist(),
        )
        remaining = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        return {"kept": remaining, "spans": list(zip(starts, ends))}

    @F.arrow_udf(f"kept binary, spans {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        offsets = arrays.lengths_to_offsets(
            spans.value_lengths().fill_null(0).to_numpy()
        )
        results = (
            remove_spans(text.as_py() or b"", starts[first:last], ends[first:last])
            for text, first, last in zip(texts.cast(pa.binary()), offsets, offsets[1:])
        )
        return pa.array(results, pa.struct({"kept": pa.binary(), "spans": spans.type}))

    # Mark the UDF nondeterministic so a filter on its output does not evaluate it a second time.
    return remove_spans_udf.asNondeterministic()

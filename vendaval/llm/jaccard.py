"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

With shingles ordered rarest first, sufficiently similar sets must have overlapping prefixes. Sets
are joined on those prefixes, and the candidates are pruned by length, positional and suffix filters
before verification (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

A large cluster of near-duplicates would make that join quadratic. A first pass connects such
clusters by comparing each set only with the most central set for each of its prefix shingles. The
full join then considers only pairs still in different components, since the others cannot change
the result. It filters whole bands of similar sets first, so few generated pairs fail the filters.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.components import connected_components
from vendaval.distributed.ordering import top_n_per_group
from vendaval.distributed.skew import lookup_join
from vendaval.frames import alias_columns
from vendaval.llm import counting, shingles, tables
from vendaval.llm.shingles import SET_KEY
from vendaval.llm.tables import DOCUMENT_KEY
from vendaval.sources.scratch import materialize_with_cleanup

# Long posting lists (the sets sharing a prefix shingle) are joined in blocks of about this size.
POSTINGS_PER_BLOCK = 2_000
# Sets in a band differ by less than this factor in both size and maximum matchable size.
BAND_WIDTH = 1.02
SUFFIX_SEGMENTS = 16


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (the minimum id in its component).

    Each document is a set of shingles of `words` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents are connected when their Jaccard
    similarity is at least `percent` per cent.

    Null or blank text has an empty set and matches nothing. Every row is a document regardless of
    its id: duplicate rows match each other, and null ids sort last when choosing the minimum.
    """
    grouped = _group_near_duplicates(docs, words, percent, id_column, text_column)
    return grouped.select(F.col("id").alias(id_column), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by `near_duplicate_groups`, keeping one row with the minimum id per group."""
    grouped = materialize_with_cleanup(
        partial(_group_near_duplicates, docs, words, percent, id_column, text_column),
        tables.store,
    )
    keyed = tables.wrap_columns(docs, tables.document_key(id_column, text_column))
    deduped = top_n_per_group(keyed, DOCUMENT_KEY, DOCUMENT_KEY, 1)
    return tables.unwrap_columns(
        deduped.join(grouped.filter("is_first"), DOCUMENT_KEY, "left_semi"), {}
    )


def _group_near_duplicates(
    docs: DataFrame, words: int, percent: int, id_column: str, text_column: str
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent between 1 and 100")
    columns = {"id": F.col(id_column), "text": F.col(text_column)}
    texts = docs.select(
        *alias_columns(tables.document_key(id_column, text_column) | columns)
    )
    chunks = counting.word_chunks(texts)
    fingerprints = tables.store(shingles.fingerprint_shingle_sets(chunks, words))
    ranked = shingles.build_ranked_sets(chunks, fingerprints, words, percent)
    sets = tables.materialize_with_row_ids(ranked, "node")
    labels = _find_components(sets, percent).join(sets.select("node", *SET_KEY), "node")

    set_key = F.struct(*SET_KEY).alias("node")
    doc_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key_text")
    non_empty = fingerprints.filter(F.col("size") > 0)
    min_doc_keys = non_empty.groupBy(set_key).agg(F.min(doc_key).alias("first_id"))
    groups = tables.assign_component_ids(
        min_doc_keys, labels.select(set_key, "component")
    )
    canonical_key = F.coalesce("component_id", doc_key)
    return lookup_join(
        fingerprints.select("*", set_key), groups, ["node"], "left"
    ).select(
        *DOCUMENT_KEY,
        "id",
        F.col("size").alias("n_shingles"),
        (canonical_key == doc_key).alias("is_first"),
        canonical_key["id"].alias("component_id"),
    )


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected `component` of each `node` whose set matches at least one other."""
    # `rest` is the number of tokens from the posting's token to the end of its set, inclusive.
    remaining = (F.col("shared") - F.col("position")).alias("rest")
    postings = sets.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).select("token", F.struct("node", "size", remaining).alias("this"))
    centrality = F.struct(F.col("this.rest") / F.col("this.size"), "this.node")
    central_postings = postings.groupBy("token").agg(
        F.max_by("this", centrality).alias("that"), F.count("*").alias("postings")
    )
    central_postings = tables.store(
        central_postings.filter(F.col("postings") > 1).drop("postings")
    )
    postings = tables.store(lookup_join(postings, central_postings, ["token"]))

    central_pairs = tables.store(_filter_candidate_pairs(postings, percent))
    labels = connected_components(_verify_pairs(central_pairs, sets))
    components_differ = F.col("this.component") != F.col("that.component")
    other_pairs = _filter_candidate_pairs(
        _cross_component_pairs(postings, labels, percent).filter(components_differ),
        percent,
    )
    other_pairs = tables.store(
        other_pairs.join(central_pairs, ["node", "neighbor"], "left_anti")
    )
    new_edges = tables.store(_verify_pairs(other_pairs, sets))
    if new_edges.isEmpty():
        return labels
    return connected_components(new_edges.union(labels.select("node", "component")))


def _cross_component_pairs(
    postings: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return a superset of the same-token posting pairs that span components and pass the filters.

    Every such pair has a posting outside the token's main component. That posting probes only the
    bands it could match, skipping any blocks reserved for its own component.
    """
    nodes = postings.select("token", "this", "this.node")
    size = F.col("this.size")
    component = F.coalesce("component", "node")
    # `reach` is the largest set size a posting can match, derived from the positional filter.
    max_size = (
        F.call_function("div", F.col("this.rest") * (100 + percent), F.lit(percent))
        - size
    )
    band_key = {
        "size": F.floor(F.log(BAND_WIDTH, size)),
        "reach": F.floor(F.log(BAND_WIDTH, max_size)),
    }
    posting = (
        F.col("this").withField("component", component).withField("reach", max_size)
    )
    banded = lookup_join(nodes, labels, ["node"], "left")
    banded = tables.store(
        banded.select(
            "token",
            F.struct(*alias_columns(band_key)).alias("band"),
            posting.alias("this"),
        )
    )
    token_stats = tables.store(_summarize_multi_component_postings(banded))

    in_major = F.col("this.component") == F.col("major")
    node_hash = F.xxhash64("this.node")
    major_blocks = F.col("major_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_major, F.pmod(node_hash, major_blocks))
    block = block.otherwise(major_blocks + F.pmod(node_hash, other_blocks))
    indexed = lookup_join(
        banded, token_stats.select("token", F.inline("bands")), ["token", "band"]
    )
    indexed = indexed.select(
        "token", "band", block.alias("block"), F.col("this").alias("that")
    )

    first = F.when(in_major, major_blocks).otherwise(0)
    last = major_blocks + other_blocks - 1
    could_match = (F.col("least_size") <= F.col("this.reach")) & (
        size <= F.col("most_reach")
    )
    probes = (
        lookup_join(banded, token_stats, ["token"])
        .filter(F.col("this.component") != F.col("main"))
        .select("token", "this", F.inline("bands"))
        .filter(could_match & (first <= last))
        .select(
            "token", "band", F.explode(F.sequence(first, last)).alias("block"), "this"
        )
    )
    # Force a sort-merge join: the optimizer cannot see the probes' fan-out and may broadcast them.
    return indexed.join(probes.hint("merge"), ["token", "band", "block"])


def _summarize_multi_component_postings(banded: DataFrame) -> DataFrame:
    """Return the `main` component and `bands` summary of each token that spans several components.

    Each band's `major` component (the one with the most postings in it) gets dedicated blocks.
    """
    component_stats = banded.groupBy("token", "band", "this.component").agg(
        F.count("*").alias("postings"),
        F.min("this.size").alias("size"),
        F.max("this.reach").alias("reach"),
    )
    band_stats = component_stats.groupBy("token", "band").agg(
        F.max(F.struct("postings", "component")).alias("largest"),
        F.ceil(F.max("postings") / POSTINGS_PER_BLOCK).alias("major_blocks"),
        F.ceil((F.sum("postings") - F.max("postings")) / POSTINGS_PER_BLOCK).alias(
            "other_blocks"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    band_stats = band_stats.withColumn("major", F.col("largest.component"))
    summary = F.struct(*band_stats.drop("token", "largest").columns)
    token_stats = band_stats.groupBy("token").agg(
        F.max("largest")["component"].alias("main"),
        F.collect_list(summary).alias("bands"),
        ((F.min("major") < F.max("major")) | (F.max("other_blocks") > 0)).alias(
            "mixed"
        ),
    )
    return token_stats.filter("mixed").drop("mixed")


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs that pass the length and positional filters for any token."""

    def get_pair(field: str) -> tuple[Column, Column]:
        return F.col("this")[field], F.col("that")[field]

    total_size = F.col("this.size") + F.col("that.size")
    min_overlap = F.call_function(
        "div", percent * total_size + 99 + percent, F.lit(100 + percent)
    )
    length_filter = 100 * F.least(*get_pair("size")) >= percent * F.greatest(
        *get_pair("size")
    )
    positional_filter = F.least(*get_pair("rest")) >= min_overlap
    edge = {
        "node": F.least(*get_pair("node")),
        "neighbor": F.greatest(*get_pair("node")),
    }
    candidates = pairs.filter(
        (edge["node"] != edge["neighbor"]) & length_filter & positional_filter
    )
    return candidates.select(
        *alias_columns(edge), min_overlap.alias("needed")
    ).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose sets share at least `needed` tokens."""
    for side in ("node", "neighbor"):
        pairs = lookup_join(
            pairs, sets.select("node", "tokens").toDF(side, f"{side}_tokens"), [side]
        )
    return pairs.mapInArrow(_filter_similar_pairs, "node long, neighbor long")


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def decode_tokens(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(value.as_buffer(), np.int64) for value in column)

    for batch in batches:
        sides = decode_tokens(batch["node_tokens"]), decode_tokens(
            batch["neighbor_tokens"]
        )
        is_similar = np.fromiter(
            map(_has_min_overlap, *sides, batch["needed"].to_numpy()), bool
        )
        yield batch.select(["node", "neighbor"]).filter(is_similar)


def _has_min_overlap(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    """Check for `needed` shared tokens, intersecting suffixes only if the suffix filter passes."""
    prefix_end = min(left[len(left) - needed], right[len(right) - needed])
    left_split, right_split = (
        side.searchsorted(prefix_end, "right") for side in (left, right)
    )
    needed -= _count_overlap(left[:left_split], right[:right_split])
    left, right = left[left_split:], right[right_split:]
    return (
        _suffix_bound(left, right) >= needed and _count_overlap(left, right) >= needed
    )


def _suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Upper-bound the overlap by summing the smaller token count between pivots (suffix filter)."""
    pivots = left[:: len(left) // SUFFIX_SEGMENTS + 1]
    segment_sizes = (
        np.diff(side.searchsorted(pivots), append=len(side)) for side in (left, right)
    )
    return np.minimum(*segment_sizes).sum()


def _count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))

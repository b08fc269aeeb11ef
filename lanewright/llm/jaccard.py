"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light join.

With shingles sorted by ascending frequency, two sets that meet the threshold share at least two
shingles among their first few, their *prefix*. Candidate generation is therefore an overlap join,
implemented following Deng, Tao and Li (SIGMOD 2018): small sets enumerate every two-shingle subset
of their prefix and join on those subsets, while large sets scan the inverted lists of their prefix.
The size boundary between small and large sets is chosen to minimize the estimated cost.

The inverted lists reference *strips*, bounded batches of likely similar documents, instead of
individual documents. A large group of near-duplicates therefore produces a few strip pairs rather
than all document pairs. Each strip pair, or *tile*, is verified exactly in a task of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    length,
    lit,
    max_by,
    nvl,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lanewright.llm.batches import (
    list_lengths,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_bounds,
    iter_sorted_groups,
)
from lanewright.llm.frames import checkpoint_to_storage, select_texts
from lanewright.llm.links import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from lanewright.llm.shingles import count_unshared_shingles, set_digests, shingle_sets
from lanewright.operators.joins import lookup_join
from lanewright.session import configured, get_shuffle_partitions

# When sizing strips, a set counts as one document per this many shingles, with a minimum of one.
_EXPECTED_SHINGLES_PER_DOCUMENT = 512
# Shingles in at least this fraction of the sets on both sides of a tile use a dense matrix product.
_DENSE_FRACTION = 1 / 16

# Make Spark push a Bloom filter of the candidate ids to the scan, so few other texts are shuffled.
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
}

_PREFIX_SUBSETS_SQL = """
    flatten(transform(prefix, (one, at) ->
        transform(slice(prefix, 1, at), other -> xxhash64(other, one))))"""


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    boundary: int | None = None,
    strip_documents: int = 1024,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have Jaccard >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased; shingles are compared by their 64-bit
    hashes. A text with fewer than ``width`` words is one shingle. A null or blank text has an empty
    set and no links. Texts are never truncated. Rows with a null id are dropped, and rows with the
    same id are treated as one document, using the largest of their sets. Other columns are ignored,
    and empty input produces empty output.

    Exact duplicates add no cost. Counting the links among *m* distinct near-duplicates takes
    ``(m / strip_documents)**2`` tiles, which are distributed across the cluster.

    Args:
        boundary: the maximum size of a small set. By default it is chosen by estimated cost.
        strip_documents: the approximate number of documents on each side of a tile. Neither this
            nor the boundary affects the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
        and ``n_links`` (the number of other documents linked directly).
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(documents).dropna().withColumn("text_hash", xxhash64("text"))
    members = _group_exact_duplicates(texts, width)
    with configured(documents.sparkSession, _BLOOM_FILTER_CONF):
        sets = checkpoint_to_storage(
            shingle_sets(_filter_candidate_texts(texts, members, width, share), width)
        )
    strip_assignments = _assign_strips(
        _build_prefix_index(sets, share), strip_documents
    )
    if boundary is None:
        boundary = choose_size_boundary(strip_assignments)
    tiles = _candidate_tiles(strip_assignments, boundary, share)

    tile_strips = tiles.select(
        "*", explode(array_distinct(array("low", "high"))).alias("strip")
    )
    summaries = checkpoint_to_storage(
        lookup_join(
            sets.join(strip_assignments.select("leader", "strip"), "leader"),
            tile_strips,
            ["strip"],
        )
        .repartition(get_shuffle_partitions(documents.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "strip")
        .mapInArrow(partial(_verify_tiles, share), LINK_SUMMARY_SCHEMA)
    )
    member_sizes = members.selectExpr(
        "doc_id", "size AS n_shingles", "leader", "copies"
    )
    return with_components(member_sizes, summaries).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with the same id are deduplicated by keeping the longest text. Rows with a null id are
    dropped. Blank texts have no links, so they are all kept.
    """
    clusters = cluster_by_jaccard(documents, width, threshold)
    representatives = documents.join(
        clusters.where("doc_id = component_id"), "doc_id", "left_semi"
    )
    longest_row = max_by(struct("*"), struct(length("text"), xxhash64("text")))
    return (
        representatives.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )


def choose_size_boundary(strip_assignments: DataFrame) -> int:
    """Return the set size (0 or a power of two) up to which subsets are cheaper than list scans.

    The cost of a small set is the number of two-shingle subsets of its ``prefix``. The cost of a
    large set is the number of strips in the inverted lists it scans.
    """
    entries = strip_assignments.selectExpr(
        "int(ceil(log2(size))) AS power",
        "strip",
        "(size(prefix) - 1) / 2 AS subsets",
        "explode(prefix) AS shingle",
    )
    scan_costs = entries.groupBy("shingle").agg(
        count_distinct("strip").alias("scanned")
    )
    saving_expr = F.sum(col("scanned") - col("subsets"))
    # Collects only one row per power of two.
    savings = sorted(
        lookup_join(entries, scan_costs, ["shingle"])
        .groupBy("power")
        .agg(saving_expr)
        .collect()
    )
    boundaries = [0, *(2**power for power, _ in savings)]
    return boundaries[np.cumsum([0, *(saving for _, saving in savings)]).argmax()]


def _min_overlap(share: Fraction) -> Column:
    """Return the minimum overlap a set of ``size`` shingles needs to meet threshold ``share``."""
    return expr(
        f"(size * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    )


def _group_exact_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Return each document with the ``leader`` id and number of ``copies`` of its shingle set."""
    largest_set = F.max(struct("size", "text_hash", "digest")).alias("largest")
    documents = checkpoint_to_storage(
        set_digests(texts, width)
        .groupBy("doc_id")
        .agg(largest_set, count("*").alias("rows"), F.sum("size").alias("all_sizes"))
        .select("doc_id", "rows", "all_sizes", "largest.*")
    )
    leaders = (
        documents.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("copies"))
    )
    members = lookup_join(documents, leaders, ["digest"], "left").drop("digest")
    return checkpoint_to_storage(
        members.withColumn("leader", nvl("leader", "doc_id")).fillna(1, "copies")
    )


def _filter_candidate_texts(
    texts: DataFrame, members: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Return the leaders' texts, pruning those with no shared prefix shingle (typically most)."""
    total_shingles = members.agg(F.sum("all_sizes")).first()[0] or 0
    # The unshared count of a duplicate id mixes several texts, so it cannot be used for pruning.
    shared_count = expr("size - if(rows = 1, nvl(private, 0), 0)")
    leaders = checkpoint_to_storage(
        members.where("doc_id = leader AND size > 0")
        .join(count_unshared_shingles(texts, width, total_shingles), "doc_id", "left")
        .select(
            "doc_id",
            "text_hash",
            "copies",
            (shared_count - _min_overlap(share)).alias("spare"),
        )
    )
    join_keys = ["doc_id", "text_hash"]
    candidates = texts.join(leaders.where("spare >= 0"), join_keys).dropDuplicates(
        join_keys
    )
    return candidates.selectExpr("doc_id AS leader", "copies", "text")


def _build_prefix_index(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per set and prefix shingle, excluding shingles that occur in only one set."""
    postings = sets.selectExpr(
        "leader", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    shingles_by_frequency = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ]
    overlap_slack = F.size("shared") - _min_overlap(share)
    # Append the same sentinel to every set so that even a one-shingle overlap forms a subset.
    prefix = F.slice(
        array_append("shared", lit(0).cast("bigint")),
        1,
        (overlap_slack + 2).cast("int"),
    )
    return checkpoint_to_storage(
        lookup_join(postings, frequencies, ["shingle"])
        .groupBy("leader", "size")
        .agg(shingles_by_frequency.alias("shared"))
        .where(overlap_slack >= 0)
        .select("leader", "size", explode(prefix).alias("shingle"))
    )


def _assign_strips(prefix_index: DataFrame, strip_documents: int) -> DataFrame:
    """Return each set's ``prefix`` and ``strip``, salting on its most frequent prefix shingle."""
    frequencies = prefix_index.groupBy("shingle").count().where("count > 1")
    bucketed_sets = checkpoint_to_storage(
        lookup_join(prefix_index, frequencies, ["shingle"])
        .groupBy("leader", "size")
        .agg(
            F.max(struct("count", "shingle"))["shingle"].alias("home"),
            sort_array(collect_list("shingle")).alias("prefix"),
        )
        .where("size(prefix) > 1")
    )
    weighted_count = F.sum(
        greatest(col("size") / _EXPECTED_SHINGLES_PER_DOCUMENT, lit(1))
    )
    strip_counts = bucketed_sets.groupBy("home").agg(
        ceil(weighted_count / strip_documents).alias("strips")
    )
    strip = xxhash64("home", pmod(xxhash64("leader"), "strips")).alias("strip")
    return checkpoint_to_storage(
        lookup_join(bucketed_sets, strip_counts, ["home"]).select(
            "leader", "size", "prefix", strip
        )
    )


def _candidate_tiles(
    strip_assignments: DataFrame, boundary: int, share: Fraction
) -> DataFrame:
    """Return the strip pairs (``low``, ``high``) in which two prefixes may share two shingles."""

    def build_postings(sets: DataFrame, keys_sql: str) -> DataFrame:
        exploded = sets.selectExpr("strip", "leader", f"explode({keys_sql}) AS key")
        leader_bounds = F.min("leader").alias("first"), F.max("leader").alias("last")
        return exploded.groupBy("key", "strip").agg(*leader_bounds)

    def join_postings(probes: DataFrame, index: DataFrame) -> DataFrame:
        return (
            probes.alias("a")
            .join(index.alias("b"), "key")
            .where("a.first <> b.last OR a.last <> b.first")
            .selectExpr(
                "key", "least(a.strip, b.strip) low", "greatest(a.strip, b.strip) high"
            )
        )

    size = col("size")
    subset_postings = build_postings(
        strip_assignments.where(size <= boundary), _PREFIX_SUBSETS_SQL
    )
    light_pairs = join_postings(subset_postings, subset_postings)

    can_match_large_set = size * share.denominator > boundary * share.numerator
    inverted_index = build_postings(
        strip_assignments.where(can_match_large_set), "prefix"
    )
    heavy_pairs = (
        join_postings(
            build_postings(strip_assignments.where(size > boundary), "prefix"),
            inverted_index,
        )
        .groupBy("low", "high")
        .agg((F.min("key") < F.max("key")).alias("twice"))
        .where("twice")
    )
    return (
        light_pairs.select("low", "high")
        .union(heavy_pairs.select("low", "high"))
        .distinct()
    )


def _verify_tiles(
    share: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, "low", "high"):
        bounds = run_bounds(tile["strip"].to_numpy())
        right_start = bounds[-2]
        left = tile["shingles"][: bounds[1]]
        right = tile["shingles"][right_start:]
        overlaps = _count_overlaps(left, right)
        union_sizes = list_lengths(left)[:, None] + list_lengths(right) - overlaps
        is_linked = overlaps * share.denominator >= union_sizes * share.numerator
        rows, columns = np.nonzero(is_linked if right_start else np.triu(is_linked, 1))
        if len(rows):
            yield summarize_links(tile, rows, columns + right_start)


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    rows, columns = (
        offsets_to_parent_indices(lengths_to_offsets(list_lengths(side)))
        for side in (left, right)
    )
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(rows)])
    left_counts, right_counts = (
        np.bincount(codes, minlength=len(encoded.dictionary))
        for codes in (left_codes, right_codes)
    )
    is_dense = (left_counts >= _DENSE_FRACTION * len(left)) & (
        right_counts >= _DENSE_FRACTION * len(right)
    )
    dense_offsets = lengths_to_offsets(is_dense)

    def build_indicator_matrix(
        set_indices: np.ndarray, codes: np.ndarray, num_sets: int
    ) -> np.ndarray:
        exact_dtype = np.float32 if dense_offsets[-1] < 2**24 else np.float64
        matrix = np.zeros((num_sets, dense_offsets[-1]), exact_dtype)
        mask = is_dense[codes]
        matrix[set_indices[mask], dense_offsets[codes[mask]]] = 1
        return matrix

    product = (
        build_indicator_matrix(rows, left_codes, len(left))
        @ build_indicator_matrix(columns, right_codes, len(right)).T
    )
    overlaps = product.astype(np.int64)

    is_sparse = ~is_dense[left_codes] & (right_counts[left_codes] > 0)
    if is_sparse.any():
        postings = columns[np.argsort(right_codes)]
        posting_offsets = lengths_to_offsets(right_counts)
        rows = rows[is_sparse]
        codes = left_codes[is_sparse]
        for start, stop in pairwise(run_bounds(rows)):
            row_codes = codes[start:stop]
            matches = postings[
                concat_ranges(posting_offsets[row_codes], right_counts[row_codes])
            ]
            overlaps[rows[start]] += np.bincount(matches, minlength=len(right))
    return overlaps

"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

1. Shingles are sorted with the most frequent last. Two similar sets must overlap in their prefixes, the first shingles
   in that order. Every ordering produces the same links; a good one only reduces the number of candidates.
2. Documents with the same prefix and size form a *group* (Bouros et al., VLDB 2012), and filtering runs on groups.
3. Each group is assigned to a *family* keyed by the most widely shared shingle in its prefix. Near-duplicates end up in
   a few families, so a group is filtered against a family's bounds instead of against each group in that family.
4. Groups that pass the filter are expanded to their distinct sets, which are verified in pairs of bounded-size blocks.
   Each block pair returns one row per linked set, so even a large near-duplicate cluster is never materialized as pairs.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.llm.batches import (
    Columns,
    prepare_corpus,
    to_list_array,
    map_chunks,
    map_partitions,
    iter_value_counts,
)
from crewhouse.llm.hashing import HashIndex, RollingHash
from crewhouse.llm.joins import filter_by_ids
from crewhouse.llm.sampling import get_top_rows, uniform
from crewhouse.llm.words import (
    sizes_to_offsets,
    distinct,
    get_parent_indices,
    get_local_indices,
    tokenize_whitespace,
)
from crewhouse.operators.network import connected_components
from crewhouse.operators.skew import ROWS_PER_SALT, salted_join
from crewhouse.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Number of most frequent shingles sent to every task so that they can be sorted last.
FREQUENT_SHINGLES = 2**19
# Prefixes are extended so that similar sets share this many prefix shingles, which rarely happens by chance.
SHARED_SHINGLES = 4
# Target block size, in shingles and in sets.
BLOCK_SHINGLES = 2**18
BLOCK_SETS = 256

_MATRIX_CELLS = 2**22
# In a binary tree, a block is compared with itself, its parent and its two children.
_NEIGHBOURS = 4


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link similar documents and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds its distinct n-grams of
    `shingle_words` words; a shorter document becomes a single shingle. Two rows are linked if their Jaccard similarity
    is at least `min_percent` percent (inclusive). `component_id` is the lowest id in the connected component.

    Texts that are null or contain no words have no links. Repeated rows are treated like any other duplicate, and rows
    with a null id are dropped. Texts are never truncated.
    """
    join = _PrefixJoin(docs, shingle_words, min_percent)
    matches = join.verify(_add_block_counts(join.candidates, block_sets), _all_blocks)
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_results = join.sets.join(
        _find_connected_components(matches), "node", "left"
    ).join(link_counts, "set_id", "left")
    return join.per_document(
        set_results, "if(size = 0, 0, copies - 1 + nvl(links, 0)) AS n_links"
    )


def find_document_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the output of `find_similar_documents` without `n_links`, scaling linearly on dense near-duplicate clusters.

    Counting links requires verifying every block pair in a cluster, but finding components can skip sets that are
    already connected. The first pass compares blocks of large families only with their neighbours in a binary tree,
    which connects most of each cluster. The second pass verifies all candidates except those within the same cluster.
    """
    join = _PrefixJoin(docs, shingle_words, min_percent)
    large_family_candidates = _add_block_counts(join.candidates, block_sets).filter(
        F.greatest("blocks", "partner_blocks") > _NEIGHBOURS
    )
    clusters = _find_connected_components(
        join.verify(large_family_candidates, _neighbouring_blocks)
    )
    matches = join.verify(
        _add_block_counts(
            _prune_intra_cluster_candidates(join.candidates, clusters), block_sets
        ),
        _all_blocks,
    )
    components = _find_connected_components(
        matches.select("node", "root").unionByName(clusters)
    )
    return join.per_document(join.sets.join(components, "node", "left"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the lowest id in each component. All columns are preserved.

    Filtering is by id, so all rows that share a retained id are kept. Rows with a null id or no words are also kept.
    """
    duplicates = find_document_components(docs, shingle_words, min_percent).filter(
        "doc_id != component_id"
    )
    return filter_by_ids(docs, duplicates, keep=False)


class _PrefixJoin:
    """Prefix-filtered join holding a corpus's distinct shingle `sets` and its `candidates` (set, partner family pairs).

    A set's `node` is the lowest id among the documents with that set.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity must be from 1 to 100 percent"
            )
        self._shingle_words = shingle_words
        self._min_percent = min_percent
        self._texts = prepare_corpus(docs).filter(F.col("doc_id").isNotNull())
        sketch_fn = partial(
            _sketch_chunk,
            shingle_words,
            min_percent,
            _find_frequent_shingles(self._texts, shingle_words),
        )
        schema = "doc_id bigint, size int, set_id binary, group_id bigint, prefix array<bigint>"
        self._sketches = materialize(
            map_chunks(self._texts, sketch_fn, schema), "prefixes"
        )
        grouped_by_set = self._sketches.groupBy("set_id", "size", "group_id")
        self.sets = materialize(
            grouped_by_set.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            ),
            "sets",
        )
        partners = _filter_groups(self._sketches, min_percent)
        self.candidates = materialize(
            self.sets.join(partners, "group_id"), "candidates"
        )

    def verify(
        self, candidates: DataFrame, select_blocks: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Compare each block with the partner blocks chosen by `select_blocks`. Only candidate texts are re-shingled."""
        candidate_texts = filter_by_ids(
            self._texts, candidates.select(F.col("node").alias("doc_id")), keep=True
        )
        shingle_sets = map_chunks(
            candidate_texts,
            partial(_shingle_chunk, self._shingle_words),
            "set_id binary, shingles array<bigint>",
        )
        block_pairs = _block_pairs(candidates, select_blocks).join(
            shingle_sets.dropDuplicates(["set_id"]), "set_id"
        )
        min_percent = self._min_percent
        matches = block_pairs.groupBy("first_block", "second_block").applyInArrow(
            lambda block_pair: _verify_candidates(block_pair, min_percent),
            "set_id binary, node bigint, root bigint, links bigint",
        )
        return materialize(matches, "linked")

    def per_document(self, set_results: DataFrame, *extra_exprs: str) -> DataFrame:
        """Join per-set results, which include the component `root` for linked sets, back to their documents."""
        doc_sets = self._sketches.select("doc_id", "size", "set_id")
        set_results = materialize(set_results.drop("size", "group_id"), "outcomes")
        return salted_join(
            doc_sets, set_results, ["set_id"], "copies", "doc_id"
        ).selectExpr(
            "doc_id",
            "bigint(size) AS n_shingles",
            "if(size = 0, doc_id, nvl(root, node)) AS component_id",
            *extra_exprs
        )


def _find_connected_components(matches: DataFrame) -> DataFrame:
    """Map each linked `node` to its `root`, the lowest node in its connected component."""
    edges = (
        matches.filter("node > root")
        .selectExpr("node AS high", "root AS low")
        .distinct()
    )
    return connected_components(materialize(edges, "forest")).toDF("node", "root")


def _find_frequent_shingles(texts: DataFrame, shingle_words: int) -> HashIndex:
    """Index the shingles that repeat most often within partitions, in ascending order of frequency."""

    def count_repeated_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shingles, counts in iter_value_counts(
            np.concatenate(_build_shingle_sets(chunk["text"], shingle_words))
            for chunk in chunks
        ):
            yield {"shingle": shingles[counts > 1], "holders": counts[counts > 1]}

    shingle_counts = (
        map_partitions(texts, count_repeated_shingles, "shingle bigint, holders bigint")
        .groupBy("shingle")
        .sum("holders")
    )
    shingle_counts = materialize(shingle_counts.toDF("shingle", "holders"), "recurring")
    top_shingles = get_top_rows(
        shingle_counts, F.col("holders") + uniform("shingle"), FREQUENT_SHINGLES
    )
    return HashIndex(top_shingles.toArrow()["shingle"].to_numpy()[::-1])


def _filter_groups(sketches: DataFrame, min_percent: int) -> DataFrame:
    """Return each `group_id` with its `family` and every `partner` family that may contain a similar set."""
    # An exact set count is not needed: any group with more than one set is a candidate for itself.
    has_multiple_sets = F.min(F.xxhash64("set_id")) != F.max(F.xxhash64("set_id"))
    groups = sketches.groupBy("group_id", "size", "prefix").agg(
        (has_multiple_sets.cast("int") + 1).alias("sets")
    )
    postings = groups.select(
        "group_id", "size", "sets", F.posexplode("prefix").alias("place", "shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.sum("sets").alias("holders"))
        .filter("holders > 1"),
        "shared",
    )
    postings = salted_join(
        postings, shared_shingles, ["shingle"], "holders", "group_id"
    ).withColumns(
        {
            # Upper bound on the intersection size if this is one of the first shingles that two sets share.
            "reach": F.least(
                "size", F.col("size") - F.col("place") + SHARED_SHINGLES - 1
            ),
            "family": F.max(F.struct("holders", "shingle")).over(
                Window.partitionBy("group_id")
            )["shingle"],
            "salts": F.ceil(F.col("holders") / ROWS_PER_SALT).cast("int"),
        }
    )
    postings = materialize(postings.drop("place", "holders"), "postings")

    family_bounds = (
        postings.groupBy("shingle", "salts", F.col("family").alias("partner"))
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.sum("sets").alias("members"),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .drop("salts")
    )
    size = F.col("size").cast("bigint")
    max_overlap = F.least("reach", "most_reach").cast("bigint")
    return (
        postings.withColumn("salt", F.pmod(F.hash("group_id"), "salts"))
        .join(family_bounds, ["shingle", "salt"])
        .filter((F.col("partner") != F.col("family")) | (F.col("members") > 1))
        .filter(
            (100 + min_percent) * max_overlap
            >= min_percent * (size + F.col("least_size"))
        )
        .groupBy("group_id", "size", "family", "partner")
        .count()
        .filter(
            100 * F.col("count")
            >= F.least(F.lit(100 * SHARED_SHINGLES), min_percent * size)
        )
        .select("group_id", "family", "partner")
    )


def _prune_intra_cluster_candidates(
    candidates: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Split each family's largest cluster (its core) into a separate family that is not compared with that cluster.

    Unclustered sets and sets in different clusters are still compared, so every link that could merge two components
    is verified.
    """
    labeled = candidates.join(clusters, "node", "left")
    root = F.col("root")
    largest_cluster = F.max(F.when(root.isNotNull(), F.struct("count", "root")))["root"]
    cores = (
        labeled.groupBy("family", "root")
        .count()
        .groupBy("family")
        .agg(largest_cluster, F.sum("count"))
    )
    cores = materialize(cores.toDF("family", "core", "rows"), "cores")
    labeled = salted_join(labeled, cores, ["family"], "rows", "set_id").drop("rows")
    labeled = salted_join(
        labeled,
        cores.toDF("partner", "partner_core", "rows"),
        ["partner"],
        "rows",
        "set_id",
    )
    family = F.when(root == F.col("core"), F.xxhash64("family")).otherwise(
        F.col("family")
    )
    is_outside_partner_core = F.col("partner_core").isNotNull() & ~root.eqNullSafe(
        F.col("partner_core")
    )
    partners = F.array_compact(
        F.array("partner", F.when(is_outside_partner_core, F.xxhash64("partner")))
    )
    family_cols = family.alias("family"), F.explode(partners).alias("partner")
    return materialize(
        labeled.select("set_id", "size", "node", "copies", *family_cols), "candidates"
    )


def _add_block_counts(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Add the number of blocks in each candidate's family (`blocks`) and partner family (`partner_blocks`)."""
    set_weight = F.greatest(F.col("size"), F.lit(BLOCK_SHINGLES // block_sets))
    members = candidates.groupBy("family", "set_id", "size").count()
    family_sizes = members.groupBy("family").agg(
        F.ceil(F.sum(set_weight) / BLOCK_SHINGLES), F.sum("count")
    )
    family_sizes = materialize(
        family_sizes.toDF("family", "blocks", "rows"), "families"
    )
    with_block_counts = salted_join(
        candidates, family_sizes, ["family"], "rows", "set_id"
    ).drop("rows")
    return salted_join(
        with_block_counts,
        family_sizes.toDF("partner", "partner_blocks", "rows"),
        ["partner"],
        "rows",
        "set_id",
    )


def _all_blocks(own: Column, blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _neighbouring_blocks(own: Column, blocks: Column) -> Column:
    neighbours = F.array_distinct(
        F.array(own, F.shiftright(own, 1), 2 * own, 2 * own + 1)
    )
    return F.filter(neighbours, lambda block: block < blocks)


def _block_pairs(
    candidates: DataFrame, select_blocks: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replicate each set to every pair of its own block and a partner block chosen by `select_blocks`."""
    own_block = F.struct(
        "family", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")
    )
    partner_block = F.struct(F.col("partner").alias("family"), "block")
    return candidates.withColumn(
        "block", F.explode(select_blocks(own_block["block"], F.col("partner_blocks")))
    ).select(
        "set_id",
        "node",
        "copies",
        F.least(own_block, partner_block).alias("first_block"),
        F.greatest(own_block, partner_block).alias("second_block"),
        (own_block <= partner_block).alias("in_first"),
        (own_block >= partner_block).alias("in_second"),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = tokenize_whitespace(texts)
    word_counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_indices = get_parent_indices(offsets)
    starts = words.bounds[text_indices] + get_local_indices(offsets)
    shingles = RollingHash(words.hashes).of(
        starts, starts + np.minimum(word_counts, shingle_words)[text_indices]
    )
    return [distinct(shingles[start:end]) for start, end in itertools.pairwise(offsets)]


def _sketch_chunk(
    shingle_words: int, min_percent: int, frequent: HashIndex, chunk: pa.RecordBatch
) -> Columns:
    sets = _build_shingle_sets(chunk["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    ranks = np.split(frequent.find(np.concatenate(sets)), np.cumsum(sizes)[:-1])
    prefix_lengths = np.minimum(
        sizes * (100 - min_percent) // 100 + SHARED_SHINGLES, sizes
    )
    prefixes = [
        shingles[np.argsort(rank, kind="stable")[:length]]
        for shingles, rank, length in zip(sets, ranks, prefix_lengths)
    ]
    group_ids = [
        xxhash.xxh3_64_intdigest(prefix, seed=len(shingles))
        for prefix, shingles in zip(prefixes, sets)
    ]
    return {
        "doc_id": chunk["doc_id"],
        "size": sizes,
        "set_id": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "group_id": np.array(group_ids, np.uint64).view(np.int64),
        "prefix": to_list_array(
            np.concatenate(prefixes), sizes_to_offsets(prefix_lengths)
        ),
    }


def _shingle_chunk(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    sets = _build_shingle_sets(chunk["text"], shingle_words)
    return {
        "set_id": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "shingles": sets,
    }


def _verify_candidates(block_pair: pa.Table, min_percent: int) -> pa.Table:
    """Return the linked row count and lowest reachable node for each set with a link across the block pair."""
    shingles = block_pair["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    overlaps = _count_shared_shingles(shingles.flatten().to_numpy(), sizes)
    is_cross_block = np.outer(
        block_pair["in_first"].to_numpy(), block_pair["in_second"].to_numpy()
    )
    adjacency = (is_cross_block | is_cross_block.T) & (
        100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    )
    np.fill_diagonal(adjacency, False)

    nodes = block_pair["node"].to_numpy()
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = np.array([start])[unvisited[[start]]]
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    result = {
        "set_id": block_pair["set_id"],
        "node": nodes,
        "root": roots,
        "links": adjacency @ block_pair["copies"].to_numpy(),
    }
    return pa.table(result).filter(adjacency.any(axis=1))


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying the incidence matrix by its transpose."""
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order], prepend=~shingles[order[0]]) == 0
    is_run_start = ~is_repeat & np.roll(is_repeat, -1)
    set_indices = get_parent_indices(sizes_to_offsets(sizes))[order][
        is_repeat | is_run_start
    ]
    columns = np.cumsum(is_run_start)[is_repeat | is_run_start] - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    width = max(_MATRIX_CELLS // len(sizes), 1)
    for first_column in range(0, is_run_start.sum(), width):
        start, end = np.searchsorted(columns, [first_column, first_column + width])
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps

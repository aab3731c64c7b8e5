"""Size-aware similarity join of documents on the Jaccard similarity of their word shingles.

With shingles ordered by ascending frequency, two similar sets share two shingles within short
prefixes. These overlaps are found as in Deng, Tao and Li (2018): small sets enumerate the 2-subsets
of their prefix and join on them, while large sets scan the posting lists of their prefix and count
matches. The size cutoff between the two minimises the estimated cost. Every candidate pair is then
verified on the full sets, so there are no false negatives or false positives. Shingles are compared
by 64-bit hash.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from staycast.llm.columns import select_rows_by_keys
from staycast.llm.components import connected_components
from staycast.llm.frequencies import UNIQUE, FrequencyLookup, map_with_frequencies
from staycast.llm.kernels import distinct, hash_columns, sizes_to_offsets, word_hashes
from staycast.operators.relational import first_row_per_group, null_safe_join, union_all
from staycast.sources.scratch import materialize, releasing_shuffles

# Approximate maximum number of entries from one posting list that a join task processes.
_LIST_SLICE = 1024
# The length threshold for hot posting lists grows by this factor in each pre-clustering round.
_HOT_TOKEN_GROWTH_FACTOR = 16
_SIZE_CLASSES_PER_DOUBLING = 4
# Relative cost: a subset is a row shuffled several times, while a scanned entry is one comparison.
_SUBSET_COST = 32

_SHINGLE_SET_SCHEMA = (
    "n_shingles long, digest binary, n_shared long, prefix array<long>, shingles binary"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive
    words, and a shorter text is a single shingle. Null, empty or blank text has no shingles and
    never matches. Rows with null or duplicate ids are treated as ordinary documents. Columns other
    than `id_col` and `text` are ignored, and empty input produces empty results.

    `boundary` overrides the cost-based cutoff for the largest set size treated as small.
    Posting lists longer than `crowd` are pre-clustered before `components` joins them. Neither
    setting affects the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text: str = "text"
    boundary: int | None = None
    crowd: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be over 0.5, up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `n_shingles` and `component_id` (its component's smallest id)."""
        rows = self._classes(docs)
        component_ids = rows.groupBy("class").agg(F.min("key.id").alias("component_id"))
        labelled = null_safe_join(rows, component_ids, ["class"])
        return labelled.select(
            col("key.id").alias(self.id_col), "n_shingles", "component_id"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each component, ordering null ids last."""
        order_by = [asc_nulls_last("key.id"), "key.variant"]
        canonical_keys = first_row_per_group(
            self._classes(docs), ["class"], order_by
        ).select("key")
        return select_rows_by_keys(docs, canonical_keys, self.id_col, self.text)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct shingle sets, and the document-to-set mapping.

        A set is identified by its smallest document id. Edges have `left_id` < `right_id` and a
        `similarity`; the mapping has the document id and its `set_id`. Unlike `components`, the
        output grows quadratically with the size of a near-duplicate cluster.
        """
        rows, sets = self._sets(docs)
        postings = _build_prefix_postings(sets).withColumn("group", col("node"))
        edges = self._verified(self._candidates(postings), sets)
        for side in "ab":
            set_ids = sets.select(
                col("node").alias(side), col("set_id").alias(f"{side}_id")
            )
            edges = null_safe_join(edges, set_ids, [side])
        id_cols = least("a_id", "b_id").alias("left_id"), greatest(
            "a_id", "b_id"
        ).alias("right_id")
        members = _join_on_digest(rows, sets.select("digest", "set_id")).select(
            col("key.id").alias(self.id_col),
            coalesce("set_id", "key.id").alias("set_id"),
        )
        return edges.select(*id_cols, "similarity"), members

    @functools.cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _suffices(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return overlap * self._ratio.denominator >= union_size * self._ratio.numerator

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `n_shingles` and a `class` unique to its connected component."""
        rows, sets = self._sets(docs)
        preclusters = connected_components(self._crowd_links(sets))
        postings = _build_prefix_postings(sets).join(preclusters, "node", "left")
        postings = materialize(
            postings.withColumn("group", coalesce("root", "node")).drop("root")
        )
        edges = (
            self._verified(self._candidates(postings), sets)
            .select("a", "b")
            .union(preclusters)
        )

        set_roots = sets.join(connected_components(edges), "node", "left")
        row_roots = _join_on_digest(
            rows, set_roots.select("digest", coalesce("root", "node").alias("root"))
        )
        singleton_key = when(col("root").isNull(), col("key")).alias("alone")
        component = struct("root", singleton_key).alias("class")
        return materialize(row_roots.select("key", "n_shingles", component))

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their set `digest`, and the distinct matchable sets with `node` ids."""

        def extract_shingles(texts: list[bytes]) -> np.ndarray:
            return np.concatenate(self._shingle_sets(texts))

        rows = map_with_frequencies(
            docs,
            extract_shingles,
            self._prefixes,
            _SHINGLE_SET_SCHEMA,
            self.id_col,
            self.text,
        )
        matchable_rows = rows.filter(col("digest").isNotNull())
        sets = first_row_per_group(
            matchable_rows, ["digest"], [asc_nulls_last("key.id")]
        )
        id_cols = {"node": monotonically_increasing_id(), "set_id": col("key.id")}
        sets = sets.withColumns(id_cols)
        return rows.select("key", "n_shingles", "digest"), materialize(sets.drop("key"))

    def _shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        sets = []
        for words in map(word_hashes, texts):
            width = max(1, min(self.shingle_words, len(words)))
            n_shingles = len(words) - width + 1
            sets.append(
                distinct(hash_columns(words[i : i + n_shingles] for i in range(width)))
            )
        return sets

    def _prefixes(
        self, texts: list[bytes], frequency_lookup: FrequencyLookup
    ) -> list[tuple]:
        """Return each text's set size, plus its set and prefix if enough shingles occur elsewhere.

        The prefix holds the rarest shingles. Those unique to the text sort first and are excluded.
        """
        sets = self._shingle_sets(texts)
        split_offsets = sizes_to_offsets([len(shingles) for shingles in sets])[1:-1]
        rows = []
        for i, levels in enumerate(
            np.split(frequency_lookup(np.concatenate(sets)), split_offsets)
        ):
            shingles, size = sets[i], len(levels)
            n_shared = np.count_nonzero(levels != UNIQUE)
            min_overlap = math.ceil(size * self._ratio)
            if not size or n_shared < min_overlap:
                rows.append((i, size, None, None, None, None))
                continue
            prefix_indices = np.argsort(levels, kind="stable")[
                size - n_shared : size - min_overlap + 2
            ]
            prefix = shingles[prefix_indices].view(np.int64)
            set_bytes = shingles.tobytes()
            rows.append(
                (i, size, xxh3_128_digest(set_bytes), n_shared, prefix, set_bytes)
            )
        return rows

    def _crowd_links(self, sets: DataFrame) -> DataFrame:
        """Find edges by comparing each set `a` in hot posting lists with one leader `b` from them.

        The join can skip pairs that these edges already connect, so a large near-duplicate cluster
        costs only a few comparisons per member. The initial leaders are the sets with the lowest
        fraction of unique shingles. These may be outliers, such as truncated copies, so lists that
        remain very long get further rounds with pseudorandom leaders.
        """
        postings = _build_prefix_postings(sets)
        edge_dfs = []
        leader_rank = 1 - col("n_shared") / col("size")
        for iteration in itertools.count():
            token_stats = postings.groupBy("token").agg(
                count("*").alias("length"),
                F.min(struct(leader_rank.alias("merit"), "node")).alias("leader"),
            )
            hot_tokens = materialize(
                token_stats.filter(
                    col("length") > self.crowd * _HOT_TOKEN_GROWTH_FACTOR**iteration
                )
            )
            if edge_dfs and hot_tokens.isEmpty():
                return union_all(edge_dfs)
            members = null_safe_join(postings, hot_tokens, ["token"], "inner").groupBy(
                col("node").alias("a")
            )
            pairs = members.agg(F.min("leader")["node"].alias("b")).filter(
                col("a") != col("b")
            )
            edge_dfs.append(self._verified(pairs, sets))
            postings = postings.join(edge_dfs[-1], col("node") == col("a"), "left_anti")
            leader_rank = xxhash64("node", lit(iteration))

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs `a`, `b` from different groups whose prefixes share two shingles."""
        # Positional filter: drop postings with too few shingles left to match the list's smallest set.
        positional_filter = self._suffices(
            col("rest") + 1, col("size"), col("smallest")
        )
        postings = materialize(
            _filter_cross_group_postings(postings).filter(positional_filter)
        )
        size_cutoff = (
            _choose_size_cutoff(postings) if self.boundary is None else self.boundary
        )

        subsets = _build_subset_postings(postings.filter(col("size") <= size_cutoff))
        subset_matches = self._meetings(
            _filter_cross_group_postings(subsets)
        ).withColumn("shared", lit(2))

        scan_postings = postings.filter(
            col("size") > math.floor(size_cutoff * self._ratio)
        )
        scan_matches = self._meetings(scan_postings).filter(col("larger") > size_cutoff)

        matches = subset_matches.unionByName(scan_matches.withColumn("shared", lit(1)))
        overlap_counts = matches.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
        return overlap_counts.filter(col("shared") >= 2).select("a", "b")

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Self-join postings, returning a row per pair and token that passes the positional filter.

        Entries in a posting list's largest group do not probe it, since the other entries will
        find them. Long lists are salted into slices to spread the work across tasks.
        """
        n_slices = ceil(col("length") / _LIST_SLICE)
        index_side = postings.withColumn("slice", pmod(xxhash64("node"), n_slices))
        probe_side = postings.filter(~col("in_main_group"))
        probe_side = probe_side.withColumn(
            "slice", explode(sequence(lit(0), n_slices - 1))
        )
        joined = probe_side.alias("x").join(index_side.alias("y"), ["token", "slice"])

        sizes = col("x.size"), col("y.size")
        max_overlap = least(col("x.rest") + 1, col("y.rest") + 1, *sizes)
        is_canonical_pair = col("y.in_main_group") | (col("x.node") < col("y.node"))
        is_cross_group = col("x.group") != col("y.group")
        return joined.filter(
            is_cross_group & is_canonical_pair & self._suffices(max_overlap, *sizes)
        ).select(
            least("x.node", "y.node").alias("a"),
            greatest("x.node", "y.node").alias("b"),
            greatest(*sizes).alias("larger"),
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the threshold, with their `similarity`."""
        for side in "ab":
            side_sets = sets.select("node", "n_shingles", "shingles").toDF(
                side, f"n_{side}", f"set_{side}"
            )
            # Force a sort-merge join: near-duplicates compress so well that Spark might broadcast them.
            pairs = null_safe_join(pairs, side_sets.hint("merge"), [side], "inner")
        overlap_udf = arrow_udf(_count_common_shingles, "long").asNondeterministic()
        with_overlap = pairs.withColumn("overlap", overlap_udf("set_a", "set_b"))
        overlap = col("overlap")
        size_a = col("n_a")
        size_b = col("n_b")
        similarity = (overlap / (size_a + size_b - overlap)).alias("similarity")
        verified_pairs = with_overlap.filter(self._suffices(overlap, size_a, size_b))
        with releasing_shuffles(sets.sparkSession):
            return materialize(verified_pairs.select("a", "b", similarity))


def _join_on_digest(rows: DataFrame, set_attributes: DataFrame) -> DataFrame:
    """Join set attributes on `digest`. The many rows with a null digest bypass the join."""
    has_digest = col("digest").isNotNull()
    joined = null_safe_join(rows.filter(has_digest), set_attributes, ["digest"])
    return joined.unionByName(rows.filter(~has_digest), allowMissingColumns=True)


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Explode prefixes to one row per `token`. `rest` counts the set's shingles from that token on."""
    tokens = sets.select("*", posexplode("prefix").alias("place", "token"))
    n_remaining = (col("n_shared") - col("place")).alias("rest")
    return tokens.select(
        "node", col("n_shingles").alias("size"), "n_shared", "token", n_remaining
    )


def _filter_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose token occurs in multiple groups, and add posting list statistics."""
    group_stats = postings.groupBy("token", "group").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    token_stats = group_stats.groupBy("token").agg(
        F.sum("count").alias("length"),
        F.min("smallest").alias("smallest"),
        F.max(struct("count", "group")).alias("main"),
    )
    cross_group = null_safe_join(
        postings,
        token_stats.filter(col("main.count") < col("length")),
        ["token"],
        "inner",
    )
    return cross_group.withColumn(
        "in_main_group", col("group") == col("main.group")
    ).drop("main")


def _build_subset_postings(postings: DataFrame) -> DataFrame:
    """Build a posting for each 2-subset of a set's tokens, using the subset's hash as its token."""
    set_cols = ["node", "group", "size"]
    entries = sort_array(collect_list(struct("rest", "token")), asc=False)
    prefixes = postings.groupBy(*set_cols).agg(entries.alias("entries"))
    exploded = prefixes.select("*", posexplode("entries").alias("place", "second"))
    token_pairs = exploded.withColumn(
        "first", explode(F.slice("entries", 1, col("place")))
    )
    token = xxhash64("first.token", "second.token").alias("token")
    return token_pairs.select(*set_cols, token, col("second.rest").alias("rest"))


def _choose_size_cutoff(postings: DataFrame) -> int:
    """Return the cutoff that minimises the cost of small-set enumeration plus large-set scans."""
    n_tokens = count("*")
    scan_cost = F.sum(when(col("in_main_group"), 0).otherwise(col("length")))
    costs = postings.groupBy("node", "size").agg(
        (_SUBSET_COST * n_tokens * (n_tokens - 1) / 2 - scan_cost).alias(
            "extra_if_small"
        )
    )
    # A few hundred logarithmic size classes cover all set sizes.
    size_classes = costs.groupBy(ceil(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
    size_cutoff = 0
    min_cost = 0.0
    cumulative_cost = 0.0
    for _, size, cost_delta in sorted(
        size_classes.agg(F.max("size"), F.sum("extra_if_small")).collect()
    ):
        cumulative_cost += cost_delta
        if cumulative_cost < min_cost:
            size_cutoff, min_cost = size, cumulative_cost
    return size_cutoff


def _count_common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    counts = []
    for left_set, right_set in zip(left, right):
        merged = np.sort(
            np.frombuffer(left_set.as_py() + right_set.as_py(), np.uint64),
            kind="stable",
        )
        counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
    return pa.array(counts, pa.int64())

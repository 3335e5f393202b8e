"""Exact Jaccard similarity join on word shingles using T-occurrence search, and near-duplicate grouping built on it.

1. Deduplicate documents by shingle set, so that each distinct set is searched once.
2. Drop shingles that occur in only one set, since they cannot add to an overlap, then drop sets with too few left.
3. Partition the remaining sets into shards, co-locating similar sets, and build an inverted index per shard.
4. Route each set to the shards that share one of its rarest shingles; the prefix filter guarantees that no match is
   missed. Within each shard, DivideSkip finds the sets that reach the required overlap.

Shingles are compared by 64-bit fingerprints. Posting lists, candidates and matches are never capped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join, shuffle_join
from reelwise.cluster.scratch import Scratch
from reelwise.cluster.settings import count_chunks
from reelwise.llm import exchange
from reelwise.llm.divide_skip import InvertedIndex
from reelwise.llm.exchange import iter_blocks
from reelwise.llm.rows import (
    Batches,
    deduplicate_by_doc_id,
    map_batches,
    total,
    with_text_columns,
)
from reelwise.llm.texts import Texts, mix64, segment_ids, sums, hash_word_windows
from reelwise.operators.components import find_connected_components

_LINKS_SCHEMA = "doc_id long, other_id long, n_common long, n_union long"
_SET_COLUMNS = ("doc_id", "n_shingles", "shingles", "label")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, n_shingles, class_id, component_id)`` for every document.

    Text is split on ASCII whitespace and A to Z are lowercased. A document's shingle set is its distinct n-grams of
    ``width`` words, or its whole word sequence if that is shorter; null and blank texts have no shingles and match
    nothing. Two documents are linked if their Jaccard similarity is at least ``percent``. ``class_id`` is the minimum
    id with an identical set and ``component_id`` is the minimum id in the connected component. Input rows are handled
    as described in :func:`~reelwise.llm.rows.deduplicate_by_doc_id`.

    Sets that are already known to be connected are not compared, so the cost of a group is linear in its size.
    """
    with exchange.create_large_value_scratch(docs.sparkSession) as scratch:
        index = _JaccardIndex(docs, scratch, width, percent)
        initial_sets = index.sets.withColumn("label", F.col("doc_id"))
        links = scratch.store(
            index.search(initial_sets, index.home_and_leader_visits(), spanning=True)
        )
        labels = _find_connected_components(links, scratch)
        labelled_sets = _with_component_labels(index.sets, labels)
        extra_links = scratch.store(
            index.search(labelled_sets, index.outsider_visits(labels), spanning=True)
        )
        if not extra_links.isEmpty():
            labels = _find_connected_components(links.union(extra_links), scratch)
        classes = index.classes.selectExpr(
            "doc_id AS member_id", "n_shingles", "class_id AS doc_id"
        )
        columns = (
            "member_id AS doc_id",
            "n_shingles",
            "doc_id AS class_id",
            "label AS component_id",
        )
        return scratch.keep(
            _with_component_labels(classes, labels).selectExpr(*columns)
        )


def similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame is ``(doc_id, other_id, n_common, n_union)`` over class ids, lower id first. The second is
    ``(doc_id, n_shingles, class_id)``. Semantics otherwise match :func:`near_duplicate_groups`, which should be used
    instead when near-duplicate groups are too large to enumerate their pairs.
    """
    with exchange.create_large_value_scratch(docs.sparkSession) as scratch:
        index = _JaccardIndex(docs, scratch, width, percent)
        links = index.search(
            index.sets.withColumn("label", F.col("doc_id")),
            index.all_visits(),
            spanning=False,
        )
        return scratch.keep(links), scratch.keep(index.classes)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the lowest-id document of each group from :func:`near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        near_duplicate_groups(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return lookup_join(docs, duplicate_ids, "doc_id", "left_anti", hot_keys=False)


def _compute_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and fingerprint of each text's distinct shingles, in text order."""
    words = texts.lowered().words()
    fingerprints, n_remaining = hash_word_windows(words, width)
    text_indices = segment_ids(words.bounds)
    is_complete = n_remaining >= np.minimum(np.diff(words.bounds), width)[text_indices]
    text_indices = text_indices[is_complete]
    fingerprints = fingerprints[is_complete]
    keys = fingerprints + mix64(text_indices)
    order = np.argsort(keys)
    duplicate_indices = order[1:][np.diff(keys[order]) == 0]
    return np.delete(text_indices, duplicate_indices), np.delete(
        fingerprints, duplicate_indices
    )


def _compute_set_digests(texts: Texts, width: int) -> dict[str, np.ndarray]:
    text_indices, shingles = _compute_shingles(texts, width)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return {
        "n_shingles": np.diff(bounds),
        "digest": sums(shingles, bounds),
        "check": sums(mix64(shingles), bounds),
    }


class _JaccardIndex:
    """Materialized intermediate tables for one similarity join.

    ``classes`` maps each document to the minimum id with the same shingle set. ``sets`` holds the candidate classes
    with their shared shingles and shard. ``prefixes`` and ``directory`` map each prefix shingle (one of a set's rarest)
    to its sets and shards respectively, and only cover shingles that appear in prefixes in multiple shards.
    """

    def __init__(self, docs: DataFrame, scratch: Scratch, width: int, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._scratch, self._percent = scratch, percent
        docs = deduplicate_by_doc_id(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        )
        self.classes = self._classes(docs, width)
        self.sets = self._sharded(self._linkable(docs, width))
        prefixes = scratch.store(self._prefixes())
        cross_shard_shingles = prefixes.groupBy("shingle").agg(
            F.expr("min(shard) != max(shard) AS spread"),
            F.expr("max_by(doc_id, centrality) AS leader_id"),
        )
        cross_shard_shingles = scratch.store(
            cross_shard_shingles.filter("spread").drop("spread")
        )
        self.prefixes = scratch.store(
            lookup_join(prefixes, cross_shard_shingles, "shingle").drop("centrality")
        )
        entries = self.prefixes.groupBy("shingle", "shard", "leader_id")
        self.directory = scratch.store(
            entries.agg(
                F.min("n_shingles").alias("least"), F.max("reach").alias("most")
            )
        )
        scratch.free(prefixes, cross_shard_shingles)

    def _classes(self, docs: DataFrame, width: int) -> DataFrame:
        schema = "n_shingles long, digest long, check long"
        digests = with_text_columns(
            docs, partial(_compute_set_digests, width=width), schema
        )
        digests = self._scratch.store(digests.drop("text"))
        duplicates = (
            digests.filter("n_shingles > 0")
            .groupBy("digest", "check")
            .agg(F.min("doc_id"), F.count("*"))
        )
        duplicates = self._scratch.store(
            duplicates.toDF("digest", "check", "class_id", "n")
            .filter("n > 1")
            .drop("n")
        )
        joined = lookup_join(digests, duplicates, ["digest", "check"], "left")
        return self._scratch.store(
            joined.selectExpr(
                "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
            )
        )

    def _linkable(self, docs: DataFrame, width: int) -> DataFrame:
        duplicate_ids = self.classes.filter("doc_id != class_id").select("doc_id")
        sizes = self.classes.filter("doc_id = class_id").drop("class_id")
        distinct_docs = lookup_join(
            docs, duplicate_ids, "doc_id", "left_anti", hot_keys=False
        )
        shared = exchange.find_repeated_occurrences(
            distinct_docs,
            partial(_compute_shingles, width=width),
            total(sizes, "n_shingles"),
        )
        shared = shared.selectExpr(
            "doc_id", "found AS shingles", "bigint(size(found)) AS n_shared"
        )
        overlap_filter = f"100 * n_shared >= {self._percent} * n_shingles"
        return self._scratch.store(
            lookup_join(shared, sizes, "doc_id", hot_keys=False).filter(overlap_filter)
        )

    def _sharded(self, sets: DataFrame) -> DataFrame:
        shingles_per_shard = self._shard_shingles()

        def assign_shards(batches: Batches) -> Batches:
            for shard, block in iter_blocks(batches, "n_shared", shingles_per_shard):
                yield block.append_column("shard", pa.array(np.full(len(block), shard)))

        # Similar sets usually have the same minimum fingerprint, so most links are found within a shard.
        sort_keys = F.col("shingles")[0], "doc_id"
        n_partitions = exchange.bucket_count(
            self._scratch.spark, total(sets, "n_shared")
        )
        sorted_sets = sets.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sharded = self._scratch.store(
            map_batches(
                sorted_sets, assign_shards, f"{sets.schema.toDDL()}, shard long"
            )
        )
        self._scratch.free(sets)
        return sharded

    def _shard_shingles(self) -> int:
        return count_chunks(exchange.max_records_per_task(self._scratch.spark), 2)

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: enough of its rarest shingles that any two matching sets must share one.

        If a shingle is the rarest that two sets share, only the shingles from that position on can overlap. This
        limits a matching set to at most ``reach`` shingles (the positional filter).
        """
        prefix_length = f"n_shared - ({self._percent} * n_shingles + 99) DIV 100 + 1"
        postings = self.sets.selectExpr("doc_id", "explode(shingles) AS shingle")
        # Most shingles occur in exactly two sets. Those sort first, so only the rest need their counts joined in.
        counts = self._scratch.store(
            postings.groupBy("shingle").count().filter("count > 2")
        )
        frequent = lookup_join(postings, counts, "shingle").groupBy("doc_id")
        frequent = frequent.agg(
            F.expr(
                "sort_array(collect_list(struct(count, shingle))).shingle AS frequent"
            )
        )
        sets = shuffle_join(self.sets, frequent, "doc_id", "left")
        by_rarity = "IF(frequent IS NULL, shingles, concat(array_except(shingles, frequent), frequent))"
        # The hash is only a tiebreaker, so that shingles pick the same leader among equally central sets.
        centrality = "n_shared / n_shingles + pmod(xxhash64(doc_id), 1000000) * 1e-12 AS centrality"
        exploded = sets.selectExpr(
            "*",
            f"posexplode(slice({by_rarity}, 1, {prefix_length})) AS (place, shingle)",
        )
        max_match_size = f"(n_shared - place) * {100 + self._percent} DIV {self._percent} - n_shingles AS reach"
        return exploded.selectExpr(
            "doc_id", "shard", "shingle", "n_shingles", max_match_size, centrality
        )

    def all_visits(self) -> DataFrame:
        """Return ``(doc_id, shard)`` routes from every set to every shard that might contain a match."""
        return self._visits_by(self.prefixes).union(self.sets.select("doc_id", "shard"))

    def home_and_leader_visits(self) -> DataFrame:
        """Route each set to its own shard, and each shingle's leader (most central set) to all the shingle's shards."""
        return self.sets.select("doc_id", "shard").union(
            self.directory.select("leader_id", "shard")
        )

    def outsider_visits(self, labels: Lookup) -> DataFrame:
        """Return the routes still needed once ``labels`` are known. Only one set of a cross-component pair has to be
        routed, so each shingle's largest component is skipped."""
        prefixes = _with_component_labels(self.prefixes, labels)
        groups = prefixes.groupBy("shingle", "label").count().groupBy("shingle")
        largest = groups.agg(
            F.expr("max(struct(count, label)).label AS largest"),
            F.expr("count(*) AS n_groups"),
        )
        largest = self._scratch.store(largest.filter("n_groups > 1"))
        return self._visits_by(
            lookup_join(prefixes, largest, "shingle").filter("label != largest")
        )

    def _visits_by(self, prefixes: DataFrame) -> DataFrame:
        queries = prefixes.selectExpr(
            "doc_id", "shingle", "n_shingles", "reach", "shard AS home"
        )
        queries = self._scratch.store(queries)
        # Prune directory entries that match none of a shingle's queries before joining them to every query.
        size_filter = "least <= reach AND n_shingles <= most"
        bound_aggs = F.min("n_shingles").alias("n_shingles"), F.max("reach").alias(
            "reach"
        )
        query_bounds = queries.groupBy("shingle").agg(*bound_aggs)
        entries = (
            shuffle_join(self.directory, query_bounds, "shingle")
            .filter(size_filter)
            .select("shingle", "shard", "least", "most")
        )
        routes = lookup_join(queries, self._scratch.store(entries), "shingle").filter(
            f"shard != home AND {size_filter}"
        )
        return routes.select("doc_id", "shard")

    def search(self, sets: DataFrame, routes: DataFrame, spanning: bool) -> DataFrame:
        """Find each set's links in the shards it is routed to. Hot shards are salted in proportion to query load."""
        routes = self._scratch.store(
            shuffle_join(
                routes.distinct(), self.sets.select("doc_id", "n_shared"), "doc_id"
            )
        )
        salt_counts = routes.groupBy("shard").agg(
            F.expr(f"ceil(sum(n_shared) / {2 * self._shard_shingles()}) AS n_turns")
        )
        salt_counts = Lookup(self._scratch.store(salt_counts))
        shard_sets = salt_counts.join(sets, "shard", hot_keys=False)
        shard_sets = shard_sets.selectExpr(
            "shard", "explode(sequence(0L, n_turns - 1)) AS turn", *_SET_COLUMNS
        )
        query_sets = salt_counts.join(routes, "shard").selectExpr(
            "doc_id", "shard", "pmod(xxhash64(doc_id), n_turns) AS turn"
        )
        query_sets = shuffle_join(query_sets, sets.select(*_SET_COLUMNS), "doc_id")
        # Both sides come from the same DataFrame, so re-alias the query columns to avoid ambiguous references.
        cogrouped = shard_sets.groupBy("shard", "turn").cogroup(
            query_sets.toDF(*query_sets.columns).groupBy("shard", "turn")
        )
        percent = self._percent
        return cogrouped.applyInArrow(
            lambda members, queries: _find_links(members, queries, percent, spanning),
            _LINKS_SCHEMA,
        )


def _find_links(
    members: pa.Table, queries: pa.Table, percent: int, spanning: bool
) -> pa.Table:
    """Link queries to a shard's matching sets: all with a greater id or, if ``spanning``, just enough to form the same
    connected components."""
    member_ids, sizes, tokens, bounds, labels = _sort_by_unique_shingles(members)
    query_ids, query_sizes, query_tokens, query_bounds, query_labels = (
        _sort_by_unique_shingles(queries)
    )
    index = InvertedIndex(tokens, bounds)
    n_shared = np.diff(bounds)
    links = []
    for query_index, (doc_id, size) in enumerate(zip(query_ids, query_sizes)):
        query = query_tokens[query_bounds[query_index] : query_bounds[query_index + 1]]
        min_overlap = -(-percent * (sizes + size) // (100 + percent))
        is_candidate = min_overlap <= np.minimum(n_shared, len(query))
        is_candidate &= (
            labels != query_labels[query_index] if spanning else member_ids > doc_id
        )
        if not is_candidate.any():
            continue
        for member, overlap in index.search(
            query, int(min_overlap[is_candidate].min()), is_candidate
        ):
            if overlap >= min_overlap[member]:
                links.append(
                    (
                        doc_id,
                        member_ids[member],
                        overlap,
                        size + sizes[member] - overlap,
                    )
                )
                if spanning:
                    member_label = labels[member]
                    query_label = query_labels[query_index]
                    is_candidate &= labels != member_label
                    labels[labels == member_label] = query_labels[
                        query_labels == member_label
                    ] = query_label
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 4).T),
        ["doc_id", "other_id", "n_common", "n_union"],
    )


def _sort_by_unique_shingles(sets: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sets' ids, sizes, tokens, token bounds and labels, sorted by ascending fraction of unique shingles."""
    n_shared = np.diff(sets["shingles"].combine_chunks().offsets)
    sets = sets.take(
        np.lexsort(
            [sets["doc_id"].to_numpy(), -n_shared / sets["n_shingles"].to_numpy()]
        )
    )
    shingles = sets["shingles"].combine_chunks()
    columns = (
        sets["doc_id"],
        sets["n_shingles"],
        shingles.values,
        shingles.offsets,
        sets["label"],
    )
    return tuple(np.asarray(column).copy() for column in columns)


def _find_connected_components(links: DataFrame, scratch: Scratch) -> Lookup:
    """Return a ``(doc_id, label)`` lookup from each linked set to the minimum id in its connected component."""
    components = find_connected_components(
        links.selectExpr("doc_id AS node", "other_id AS other")
    )
    min_ids = scratch.store(
        components.groupBy("label").agg(F.min("node").alias("least"))
    )
    return Lookup(
        scratch.store(
            lookup_join(components, min_ids, "label").selectExpr(
                "node AS doc_id", "least AS label"
            )
        )
    )


def _with_component_labels(df: DataFrame, labels: Lookup) -> DataFrame:
    return labels.join(df, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )

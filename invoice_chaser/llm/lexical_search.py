"""Term-at-a-time BM25 search with lossless accumulator pruning.

Query terms are processed rarest first. Each adds its score to the accumulators of the documents that
contain it. Once the remaining terms combined can't raise a new document to the k-th best partial score,
no more accumulators are created, and the common terms are only looked up for existing candidates.
This is the "continue" strategy of Moffat and Zobel, "Self-Indexing Inverted Files for Fast Text
Retrieval" (1996), with a score upper bound in place of their fixed number of accumulators.

Each task holds one block of queries and scans its assigned index shards one at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from invoice_chaser.llm.arrays import (
    flatten_bytes,
    offsets_to_parent_indices,
    mark_run_starts,
)
from invoice_chaser.llm.frames import Workspace, materialize_until_release
from invoice_chaser.llm.tasks import (
    Columns,
    slice_batches_by_bytes,
    map_partitions,
    align_batches_to_groups,
)
from invoice_chaser.llm.term_index import (
    DOCUMENT_DTYPE,
    POSTING_DTYPE,
    TermIndex,
    build_index,
    tokenize_terms,
)
from invoice_chaser.operators.skew import aggregate_per_key

# A query vocabulary up to this size is shipped to the indexing tasks. Above it, all corpus terms are indexed.
MAX_VOCABULARY_BYTES = 4 << 20
SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class BM25Config:
    """Fixed-point BM25 parameters: `saturation` is 10 * k1 and `length_percent` is 100 * b.

    For N documents with L terms in total, document frequency df gives a term weight of floor(1000 ln((2N + 2) / (2df + 1))).
    A document of n terms has length normalization m = 100 - length_percent + length_percent * n * N div L.
    A term with frequency tf in that document scores its weight times 10^9 tf div (1000 tf + saturation * m).
    """

    saturation: int = 12
    length_percent: int = 75

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "saturation must not be negative, and length_percent must lie between 0 and 100"
            )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return `saturation * m` for each document length. Uses Python ints, as n * N can overflow int64 on a large corpus."""
        relative_lengths = (
            lengths.astype(object) * (self.length_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.saturation * (100 - self.length_percent + relative_lengths)


class PostingList(NamedTuple):
    """A term's postings in one shard: ascending document indices (`docs`), scores (`amounts`) and max score (`most`)."""

    docs: np.ndarray
    amounts: np.ndarray
    most: int


def search_bm25(
    queries: DataFrame, docs: DataFrame, k: int = 10, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, 1-based `rank`, `doc_id` and `score`.

    Only positive scores are returned, and ties go to the lower `doc_id`. Texts are never truncated.
    Null or empty queries match nothing, and null or empty documents are excluded from corpus statistics.
    Rows with a null id are ignored. Rows that share a `query_id` are merged into one query with
    deduplicated terms; duplicate document rows are counted and ranked separately. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    with Workspace(docs.sparkSession) as workspace:
        terms = workspace.keep(extract_query_terms(queries))
        distinct_terms = terms.select("term").distinct()
        vocabulary_bytes = (
            distinct_terms.agg(F.sum(octet_length("term") + 4)).first()[0] or 0
        )
        vocabulary = (
            distinct_terms.toArrow()["term"].combine_chunks()
            if vocabulary_bytes <= MAX_VOCABULARY_BYTES
            else None
        )
        return materialize_until_release(
            search_index(terms, build_index(docs, workspace, vocabulary), k, config)
        )


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize queries and return the distinct (`query_id`, `term`) pairs."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "text"):
            term_ids, terms, offsets = tokenize_terms(batch["text"])
            yield batch["query_id"].take(
                offsets_to_parent_indices(offsets)
            ), terms.take(term_ids)

    texts = queries.select(
        col("query_id").cast("long"), col("text").cast("string")
    ).dropna()
    return map_partitions(
        texts, tokenize_partition, "query_id long, term string"
    ).distinct()


def search_index(
    terms: DataFrame,
    index: TermIndex,
    k: int,
    config: BM25Config = BM25Config(),
    terms_per_block: int = 100_000,
) -> DataFrame:
    """Search like `search_bm25`, using materialized `extract_query_terms` output and a reusable, prebuilt index."""
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = max(math.ceil(terms.count() / terms_per_block), 1)
    parallelism = terms.sparkSession.sparkContext.defaultParallelism
    n_shard_groups = max(
        min(math.ceil(parallelism / n_blocks), index.n_shards),
        math.ceil(index.n_shards / SHARDS_PER_TASK),
        1,
    )
    n_docs, n_terms = index.n_docs, index.n_terms

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = (
            batch[start:end]
            for batch, offsets in align_batches_to_groups(batches, "shard")
            for start, end in pairwise(offsets)
        )
        block = None
        for rows in groups:
            if rows["query_id"][0].is_valid:
                block = _QueryBlock(rows, k)
            elif block:
                documents = flatten_bytes(rows["entries"][:1])[0].view(DOCUMENT_DTYPE)
                block.search(
                    documents["doc_id"],
                    config.damping(documents["length"], n_docs, n_terms),
                    rows[1:],
                )
        if block:
            yield block.best()

    idf = floor(1000 * ln(float(2 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias(
        "weight"
    )
    terms = terms.withColumn("block", pmod(xxhash64("query_id"), lit(n_blocks)))
    weighted_terms = terms.join(
        aggregate_per_key(index.lists, ["term"], idf).filter(col("weight") > 0), "term"
    )
    posting_lists = index.lists.join(
        aggregate_per_key(terms, ["term", "block"]), "term"
    ).drop("n_docs")
    shards = posting_lists.unionByName(
        index.shards.withColumn("block", explode_range(n_blocks)),
        allowMissingColumns=True,
    )
    # Within a partition, queries sort before shards, and each shard's document row before its posting lists.
    rows = shards.withColumn("share", col("shard") % n_shard_groups).unionByName(
        weighted_terms.withColumns(
            {"shard": lit(-1), "share": explode_range(n_shard_groups)}
        ),
        allowMissingColumns=True,
    )
    partitioned = rows.repartitionById(
        n_blocks * n_shard_groups,
        (col("block") * n_shard_groups + col("share")).cast("int"),
    )
    sorted_rows = partitioned.drop("block", "share").sortWithinPartitions(
        "shard", "query_id", desc("weight"), "term"
    )
    candidates = map_partitions(
        sorted_rows, search_partition, "query_id long, doc_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def accumulate_scores(
    posting_lists: Sequence[PostingList],
    k: int,
    top_scores: np.ndarray,
    accumulators: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's top-`k` candidates and their exact scores, given the `top_scores` from earlier shards.

    `posting_lists` are ordered rarest term first. `accumulators` holds one zero per shard document and is reset on return.
    """
    max_remaining = sum(posting_list.most for posting_list in posting_lists)
    touched_docs = candidates = np.empty(0, np.intp)
    for doc_indices, term_scores, max_score in posting_lists:
        partial_scores = accumulators[candidates]
        scores = np.concatenate([top_scores, partial_scores])
        threshold = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        # Don't prune ties: a document can still win the tie-break on its id.
        if max_remaining >= threshold:
            touched_docs = candidates = np.concatenate(
                [
                    candidates,
                    doc_indices[(accumulators[doc_indices] == 0) & (term_scores > 0)],
                ]
            )
            accumulators[doc_indices] += term_scores
        else:
            candidates = candidates[partial_scores + max_remaining >= threshold]
            if not len(candidates):
                break
            positions = np.minimum(
                doc_indices.searchsorted(candidates), len(doc_indices) - 1
            )
            accumulators[candidates] += term_scores[positions] * (
                doc_indices[positions] == candidates
            )
        max_remaining -= max_score
    scores = accumulators[candidates]
    accumulators[touched_docs] = 0
    return candidates, scores


class _QueryBlock:
    """A block of queries and their running top-k results, built from weighted term rows in processing order."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        encoded_terms = rows["term"].dictionary_encode()
        query_ids = rows["query_id"].to_numpy()
        starts = np.flatnonzero(mark_run_starts(query_ids))
        term_ids = encoded_terms.indices.to_numpy()
        self._k = k
        self._ids = query_ids[starts]
        self._terms = encoded_terms.dictionary
        self._codes = [
            query_term_ids.tolist() for query_term_ids in np.split(term_ids, starts[1:])
        ]
        self._weights = np.zeros(len(self._terms), np.int64)
        self._weights[term_ids] = rows["weight"].to_numpy()
        self._best = [np.empty((2, 0), np.int64)] * len(starts)

    def search(
        self, doc_ids: np.ndarray, damping: np.ndarray, posting_batch: pa.RecordBatch
    ) -> None:
        """Score one shard's documents and merge them into each query's top-k results."""
        postings_by_term = self._gains(damping, posting_batch)
        accumulators = np.zeros(len(doc_ids), np.int64)
        for query_index, term_ids in enumerate(self._codes):
            posting_lists = [
                postings_by_term[term_id]
                for term_id in term_ids
                if term_id in postings_by_term
            ]
            doc_indices, scores = accumulate_scores(
                posting_lists, self._k, self._best[query_index][1], accumulators
            )
            if len(doc_indices):
                merged = np.hstack(
                    [self._best[query_index], [doc_ids[doc_indices], scores]]
                )
                self._best[query_index] = merged[
                    :, np.lexsort((merged[0], -merged[1]))[: self._k]
                ]

    def best(self) -> Columns:
        return np.repeat(
            self._ids, [top_k.shape[1] for top_k in self._best]
        ), *np.hstack(self._best)

    def _gains(
        self, damping: np.ndarray, posting_batch: pa.RecordBatch
    ) -> dict[int, PostingList]:
        data, byte_offsets = flatten_bytes(posting_batch["entries"])
        postings = data.view(POSTING_DTYPE)
        offsets = byte_offsets // POSTING_DTYPE.itemsize
        term_ids = (
            pc.index_in(posting_batch["term"], self._terms).fill_null(-1).to_numpy()
        )
        doc_indices = postings["doc"].astype(np.intp)
        term_freqs = postings["tf"].astype(np.int64)
        weights = np.repeat(self._weights[term_ids], np.diff(offsets))
        scores = weights * (
            10**9 * term_freqs // (1000 * term_freqs + damping[doc_indices])
        )
        spans = zip(
            term_ids.tolist(),
            pairwise(offsets),
            np.maximum.reduceat(scores, offsets[:-1]).tolist(),
            strict=True,
        )
        return {
            term_id: PostingList(doc_indices[start:end], scores[start:end], max_score)
            for term_id, (start, end), max_score in spans
        }

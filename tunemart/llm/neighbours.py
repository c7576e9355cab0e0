"""Approximate maximum inner product search using multi-probe p-stable LSH.

Adding one dimension maps all rows onto a sphere, where maximizing the inner product is equivalent
to minimizing the distance (Neyshabur and Srebro, 2015). Rows are shuffled by hash bucket and
queries by the buckets they probe; buckets are grouped into task-sized *cells*. Candidates from
all hash tables are then merged and ranked by exact inner product.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tunemart.frames import union_by_name
from tunemart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from tunemart.llm.sampling import draw
from tunemart.llm.stable_hashing import HashTables
from tunemart.llm.tasks import map_partitions
from tunemart.scaling.ranking import top_per_group
from tunemart.sources.scratch import materialize

_MAX_HASHES = 32
_QUERY_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Layout and tuning parameters for the LSH index.

    Each query probes ``probes`` buckets in each of the ``tables`` hash tables. Buckets are made as
    selective as the target ``recall`` allows, measured against the exact neighbours of at most
    ``tuning_queries`` queries. A task compares up to about ``cell_rows`` rows with
    ``cell_queries`` queries; larger cells are split into slices without dropping any pairs.
    """

    tables: int = 8
    probes: int = 128
    recall: float = 0.97
    tuning_queries: int = 200
    cell_rows: int = 65_536
    cell_queries: int = 8_192
    seed: int = 0


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors with norm at most ``radius`` onto the unit sphere."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def row_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.matrix(vectors) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = np.pad(self.matrix(vectors), [(0, 0), (0, 1)])
        return points / np.hypot.reduce(points, axis=1, keepdims=True)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``, with
    ties broken by the smaller ID. Rows with the same ID as the query are excluded.

    Null IDs are dropped, as are vectors that are null, all zero, or contain a null or non-finite
    value. Shorter vectors are zero-padded. Duplicate IDs are deduplicated, keeping the best score.
    Queries with fewer than ``k`` candidates in their buckets fall back to brute-force search.
    """
    rows, queries = _filter_valid_vectors(rows), _filter_valid_vectors(queries)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_dim = F.max(size("embedding"))
    num_rows, row_dim, radius = rows.agg(count("*"), max_dim, F.max(norm)).first()
    transform = _UnitSphereTransform(
        max(row_dim or 1, queries.agg(max_dim).first()[0] or 1), radius or 1.0
    )
    num_cells = num_rows // config.cell_rows + 1
    brute_force = HashTables(transform.dimensions + 1, tables=1, hashes=0)

    def run_search(query_df: DataFrame, tables: HashTables) -> DataFrame:
        index_df = _build_index(rows, transform, tables, num_cells)
        probes_df = _build_probes(query_df, transform, tables, num_cells, config.probes)
        return _rank_candidates(
            _score_candidates(index_df, probes_df, transform, k, config), k
        )

    sampled_queries = draw(
        queries, config.tuning_queries, "vec_id", "embedding", lit(config.seed)
    )
    sample = materialize(sampled_queries.drop("lot"))
    tables = _tune_hash_tables(
        rows, sample, run_search(sample, brute_force), transform, config
    )
    results = materialize(run_search(queries, tables))
    complete_ids = results.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    return (
        results
        if fallback_queries.isEmpty()
        else _rank_candidates(
            union_by_name(results, run_search(fallback_queries, brute_force)), k
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    non_null_df = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
    return non_null_df.filter(is_finite & is_nonzero)


def _tune_hash_tables(
    rows: DataFrame,
    sample: DataFrame,
    ground_truth: DataFrame,
    transform: _UnitSphereTransform,
    config: SearchConfig,
) -> HashTables:
    """Return the most selective hash tables that meet the target recall on the sampled queries."""
    true_neighbours = broadcast(
        ground_truth.join(sample.toDF("query_id", "query"), "query_id")
    )
    pairs = (
        rows.join(true_neighbours, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("query").alias("query"), F.max("embedding").alias("row"))
        .toArrow()
    )
    query_ids = pairs["query_id"].to_numpy()
    _, first_idx, query_idx = np.unique(
        query_ids, return_index=True, return_inverse=True
    )
    query_points = transform.query_points(pairs["query"].take(first_idx))
    neighbour_points = transform.row_points(pairs["row"])

    def build_tables(num_hashes: int) -> HashTables:
        return HashTables(
            transform.dimensions + 1, config.tables, num_hashes, config.seed
        )

    def compute_recall(tables: HashTables) -> float:
        hits = (
            tables.probes(query_points, config.probes)[query_idx]
            == tables.buckets(neighbour_points)[:, :, None]
        )
        return hits.any(axis=(1, 2)).sum() / max(len(query_ids), 1)

    num_hashes = 1
    while (
        num_hashes < _MAX_HASHES
        and compute_recall(build_tables(num_hashes + 1)) >= config.recall
    ):
        num_hashes += 1
    return build_tables(num_hashes)


def _build_index(
    rows: DataFrame, transform: _UnitSphereTransform, tables: HashTables, num_cells: int
) -> DataFrame:
    """Emit each row once per hash table, with its ``bucket`` and ``cell``."""

    def hash_partition(batches):
        for batch in batches:
            buckets = tables.buckets(transform.row_points(batch["embedding"]))
            offsets = np.arange(len(batch) + 1) * tables.tables
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "buckets": bucket_lists,
            }

    schema = (
        f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, buckets array<long>"
    )
    exploded_buckets = posexplode("buckets").alias("table", "bucket")
    cell = col("table").cast("long") * num_cells + pmod("bucket", lit(num_cells))
    hashed = map_partitions(rows, hash_partition, schema).select(
        "vec_id", "embedding", exploded_buckets
    )
    return hashed.withColumn("cell", cell).drop("table")


def _build_probes(
    queries: DataFrame,
    transform: _UnitSphereTransform,
    tables: HashTables,
    num_cells: int,
    num_probes: int,
) -> DataFrame:
    """Emit each query once per probed ``cell``, with the ``buckets`` to probe in that cell."""

    def generate_probes(batches):
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                buckets = tables.probes(
                    transform.query_points(chunk["embedding"]), num_probes
                )
                cell_ids = (
                    np.arange(tables.tables)[:, None] * num_cells + buckets % num_cells
                ).ravel()
                query_idx = np.arange(len(chunk)).repeat(buckets[0].size)
                order = np.lexsort((cell_ids, query_idx))
                offsets = run_offsets(query_idx, cell_ids[order])
                cell_queries = chunk.take(query_idx[offsets[:-1]])
                yield {
                    "query_id": cell_queries["vec_id"],
                    "query": cell_queries["embedding"],
                    "cell": cell_ids[order[offsets[:-1]]],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.ravel()[order]
                    ),
                }

    embedding_type = dict(queries.dtypes)["embedding"]
    schema = f"query_id long, query {embedding_type}, cell long, buckets array<long>"
    return map_partitions(queries, generate_probes, schema)


def _score_candidates(
    index_df: DataFrame,
    probes_df: DataFrame,
    transform: _UnitSphereTransform,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every slice of every cell it probes."""
    cell_entries = union_by_name(
        index_df.selectExpr("cell", "1 AS row"),
        probes_df.selectExpr("cell", "1 AS query"),
    )
    slice_counts = cell_entries.groupBy("cell").agg(
        ceil(count("row") / config.cell_rows).alias("row_slices"),
        ceil(count("query") / config.cell_queries).alias("query_slices"),
    )
    skewed_cells = materialize(
        slice_counts.filter("row_slices > 1 OR query_slices > 1")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        with_slice_counts = df.join(skewed_cells, "cell", "left")
        salt = pmod(xxhash64(*df.columns), f"{side}_slices")
        other_salts = explode(sequence(lit(0), col(f"{other_side}_slices") - 1))
        return (
            with_slice_counts.fillna(1, ["row_slices", "query_slices"])
            .filter("row_slices > 0 AND query_slices > 0")
            .select(
                *df.columns,
                salt.alias(f"{side}_slice"),
                other_salts.alias(f"{other_side}_slice"),
            )
            .groupBy("cell", "row_slice", "query_slice")
        )

    def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _Tile(rows, queries, transform, k).search()

    cogrouped = group_by_tile(index_df, "row", "query").cogroup(
        group_by_tile(probes_df, "query", "row")
    )
    return cogrouped.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class _Tile:
    """Top-k search over the rows and queries of a single cogroup."""

    def __init__(
        self, rows: pa.Table, queries: pa.Table, transform: _UnitSphereTransform, k: int
    ):
        rows = rows.sort_by("bucket")
        self._k, self._wanted = k, queries["buckets"]
        self._buckets = rows["bucket"].to_numpy()
        self._row_ids = rows["vec_id"].to_numpy()
        self._query_ids = queries["query_id"].to_numpy()
        self._rows = transform.matrix(rows["embedding"])
        self._queries = transform.matrix(queries["query"])
        # Rounding in matrix products varies by position, so use a tolerance to keep near ties.
        self._slack = 1e-12 * transform.radius * np.abs(self._queries).sum(axis=1)
        self._best = np.full((len(queries), k), -np.inf)
        # Results are deduplicated by ID, so only one row per ID may raise the top-k threshold.
        self._repeated = np.ones(len(rows), bool)
        self._repeated[np.unique(self._row_ids, return_index=True)[1]] = False

    def search(self) -> pa.Table:
        """Return the top ``k`` distinct IDs for each query."""
        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        num_buffered = 0
        for query_batch, row_slice in self._meetings():
            candidates.append(self._contenders(query_batch, row_slice))
            num_buffered += len(candidates[-1][0])
            if num_buffered > _SCORE_BATCH_SIZE:
                candidates = [self._leaders(candidates)]
                num_buffered = 0
        query_idx, row_idx, scores = self._leaders(candidates)
        id_columns = {
            "query_id": self._query_ids[query_idx],
            "vec_id": self._row_ids[row_idx],
        }
        return pa.table(id_columns | {"score": scores})

    def _meetings(self):
        """Yield (query indices, row slice) batches for each non-empty probed bucket."""
        probed_buckets = pc.list_flatten(self._wanted).to_numpy()
        order = np.argsort(probed_buckets)
        probed_buckets, query_idx = (
            probed_buckets[order],
            pc.list_parent_indices(self._wanted).to_numpy()[order],
        )
        offsets = run_offsets(self._buckets)
        probe_starts, probe_ends = (
            np.searchsorted(probed_buckets, self._buckets[offsets[:-1]], side)
            for side in ("left", "right")
        )
        for probe_start, probe_end, row_start, row_end in zip(
            probe_starts, probe_ends, offsets, offsets[1:]
        ):
            batch_size = max(_SCORE_BATCH_SIZE // (row_end - row_start), 1)
            for start in range(probe_start, probe_end, batch_size):
                yield query_idx[start : min(start + batch_size, probe_end)], slice(
                    row_start, row_end
                )

    def _contenders(self, query_batch: np.ndarray, rows: slice) -> tuple:
        """Update the running top ``k`` and return its pairs as (query, row, approximate score)."""
        scores = self._queries[query_batch] @ self._rows[rows].T
        not_self = self._query_ids[query_batch, None] != self._row_ids[rows]
        masked_scores = np.where(not_self & ~self._repeated[rows], scores, -np.inf)
        top_scores = np.partition(
            np.hstack([self._best[query_batch], masked_scores]), -self._k
        )[:, -self._k :]
        self._best[query_batch] = top_scores
        query_idx, row_idx = np.nonzero(
            not_self & (scores >= top_scores[:, :1] - self._slack[query_batch, None])
        )
        return query_batch[query_idx], row_idx + rows.start, scores[query_idx, row_idx]

    def _leaders(self, candidates: list[tuple]) -> tuple:
        """Rescore the remaining candidates exactly and keep the top ``k`` IDs per query."""
        query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
        meets_threshold = approx_scores >= (self._best[:, 0] - self._slack)[query_idx]
        query_idx = query_idx[meets_threshold]
        row_idx = row_idx[meets_threshold]
        scores = np.zeros(len(query_idx))
        for query_component, row_component in zip(self._queries.T, self._rows.T):
            scores += query_component[query_idx] * row_component[row_idx]
        ids = self._row_ids[row_idx]
        order = np.lexsort((-scores, ids, query_idx))
        order = order[run_offsets(query_idx[order], ids[order])[:-1]]
        order = order[np.lexsort((ids[order], -scores[order], query_idx[order]))]
        counts = np.bincount(query_idx[order])
        order = order[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, self._k))
        ]
        return query_idx[order], row_idx[order], scores[order]

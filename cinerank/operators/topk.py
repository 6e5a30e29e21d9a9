"""Per-user top-k movies from a factor model.

Exact ranking (``top_k_per_user``)
    What a user is shown depends only on the direction of its vector, so users are dealt to groups of
    similar direction. For a cone of directions, most of the catalog can be ruled out: a movie that scores
    lower than k others in every direction of the cone is in nobody's list. A group gets only the movies
    that are left; there it is split into ever narrower cones, and the users of each score what remains.
    The bounds allow for rounding, so no list loses a movie. Where few movies can be ruled out (vectors of many
    factors), more of them are scored. Neither users nor movies pass through the driver, except a bounded
    sample of users that gives the groups their directions.
    Ties in score go to the lower movie_id.

Approximate ranking (``approx_top_k_per_user``)
    The ranking a user gets depends only on the direction of its vector. Users are clustered by
    direction (k-means on unit vectors); each cluster's centroid is scored against all movies
    (centroids are few and broadcast, movies are scanned in place) and keeps its ``candidates``
    best movies. Each user then scores only its cluster's candidates, inside its own row, and
    keeps the k best: work per user is bounded by ``candidates`` instead of the catalog size.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import dot

TOPK_SCHEMA = "user_id INT, rank INT, movie_id INT, score DOUBLE"

# Users per group, and movies that a task looks through at once: at rank 4, about 4 MB.
USER_BLOCK, MOVIE_BLOCK = 16_384, 100_000
# Directions that users are grouped by.
MAX_CONES = 512
# Cones of so few users, or of so few pairs, are scored without narrowing them further.
FEW_USERS, FEW_PAIRS = 16, 16_384
# Users whose nearest directions are looked up at once.
NEAR_ROWS = 256
# Score-matrix cells a task holds at once (users in a batch x movies in a block).
DEFAULT_MAX_CELLS = 4_000_000
# Buckets of movie ids for the first cut of per-cluster candidate lists.
CUT_BUCKETS = 64


def top_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the k best entries per row, best first; ties to the lower index.

    Columns must be in ascending movie_id order for the tie rule to mean "lower movie_id".
    """
    b, n = scores.shape
    if k >= n:
        cols = np.broadcast_to(np.arange(n), scores.shape)
        order = np.lexsort((cols, -scores), axis=1)
        return order
    kth = np.partition(scores, n - k, axis=1)[:, n - k]
    greater = scores > kth[:, None]
    need = k - greater.sum(axis=1)
    equal = scores == kth[:, None]
    take_equal = equal & (np.cumsum(equal, axis=1) <= need[:, None])
    _, cols = np.nonzero(greater | take_equal)
    cols = cols.reshape(b, k)
    vals = np.take_along_axis(scores, cols, axis=1)
    order = np.lexsort((cols, -vals), axis=1)
    return np.take_along_axis(cols, order, axis=1)


def _arrow_vectors(table, key: str = "movie_id"):
    """(ids, float64 matrix) from an Arrow table with ``key`` and ``features``."""
    ids = table.column(key).to_numpy().astype(np.int64)
    if len(ids) == 0:
        return ids, np.zeros((0, 0))
    features = table.column("features").combine_chunks()
    lengths = np.diff(features.offsets.to_numpy())
    if lengths.min() != lengths.max():
        raise ValueError("factor vectors must all have the same length")
    mat = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return ids, mat.reshape(len(ids), int(lengths[0]))


def _tables(batches, rows: int):
    """The batches joined to tables of at least ``rows`` rows, except the last; none is empty."""
    held, n = [], 0
    for batch in batches:
        held, n = [*held, batch], n + batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def rank_candidates(candidates: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """Keep each user's k best candidate rows (score desc, movie_id asc) and renumber ranks."""
    score = F.col("score") if decimals is None else F.bround("score", decimals)
    w = Window.partitionBy("user_id").orderBy(score.desc(), F.asc("movie_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")
    )


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1; zero vectors stay."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _scores(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Dot products, summed in the order of the factors: a matrix product may round equal pairs differently."""
    total = np.zeros((len(users), len(movies)))
    for i in range(movies.shape[1]):
        total += np.multiply.outer(users[:, i], movies[:, i])
    return total


def _widths(users: np.ndarray, center: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """How far each user's direction is from ``center`` (a tangent), and ``step`` in scores of a user whose
    vector reaches 1 along it. Both are infinite for a user pointing elsewhere."""
    along = (users * center).sum(axis=1)
    ahead = along > 1e-3 * np.linalg.norm(users, axis=1)
    along = np.where(ahead, along, 1)
    aside = np.linalg.norm(users / along[:, None] - center, axis=1)
    return np.where(ahead, aside, np.inf), np.where(ahead, step / along, np.inf)


def contenders(movies: np.ndarray, center: np.ndarray, width: float, step: float, k: int) -> np.ndarray:
    """Indices of the movies that may be among the k best for a user of the cone around ``center``.

    Users of the cone are multiples of center + w, with w at right angles to it and no longer than ``width``.
    Scores less than ``step`` apart may count as equal."""
    if len(movies) <= k or not np.isfinite(width + step):
        return np.arange(len(movies))
    best = np.argpartition(movies @ center, len(movies) - k)[-k:]
    # Against a movie near the top, what all movies have in common cancels out.
    apart = movies - movies[best].mean(axis=0)
    middle = apart @ center
    swing = width * np.linalg.norm(apart - np.multiply.outer(middle, center), axis=1)
    rounding = 1e-9 * (1 + width) * np.abs(movies).max()
    return np.flatnonzero(middle + swing >= (middle - swing)[best].min() - step - rounding)


def listable(ids: np.ndarray, movies: np.ndarray, k: int) -> np.ndarray:
    """Indices of the movies left when those with equal vectors are cut to the k lowest ids, in ascending order of id.

    Equal vectors tie for every user. Fitted models have many: movies rated once, alike and by the same user."""
    order = np.lexsort([ids, *movies.T])
    starts = np.ones(len(order), bool)
    starts[1:] = (np.diff(movies[order], axis=0) != 0).any(axis=1)
    firsts = np.flatnonzero(starts)
    kept = order[np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order))) < k]
    return kept[np.argsort(ids[kept], kind="stable")]


def _nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The center whose direction is nearest to each vector; in slices, so that the products stay in the cache."""
    parts = [vectors[i : i + NEAR_ROWS] for i in range(0, len(vectors), NEAR_ROWS)]
    return np.concatenate([(_directions(part) @ centers.T).argmax(axis=1) for part in parts])


def _best_movies(users: np.ndarray, movies: np.ndarray, k: int, max_cells: int, decimals: int | None):
    """(indices, scores) of each user's k best movies, best first; movies are in ascending order of id."""
    k = min(k, len(movies))
    found, scores = np.empty((len(users), k), np.int64), np.empty((len(users), k))
    directions, step = _directions(users), 0.0 if decimals is None else 10.0**-decimals
    cones = [(np.arange(len(users)), np.arange(len(movies)))]
    while cones:
        rows, columns = cones.pop()
        center = _directions(directions[rows].mean(axis=0, keepdims=True))[0]
        width, steps = _widths(users[rows], center, step)
        columns = columns[contenders(movies[columns], center, width.max(), steps.max(), k)]
        spread = np.ptp(users[rows], axis=0).any()
        if spread and len(rows) > FEW_USERS and len(rows) * len(columns) > FEW_PAIRS and len(columns) > k:
            axis = np.ptp(directions[rows], axis=0).argmax()
            order = np.argsort(directions[rows, axis], kind="stable")
            cones += [(half, columns) for half in np.array_split(rows[order], 2)]
            continue
        # Users with the same vector have the same list.
        size = max(1, max_cells // len(columns)) if spread else len(rows)
        for start in range(0, len(rows), size):
            some = rows[start : start + size]
            s = _scores(users[some] if spread else users[some[:1]], movies[columns])
            top = top_indices(s if decimals is None else s.round(decimals) + 0.0, k)
            found[some], scores[some] = columns[top], np.take_along_axis(s, top, axis=1)
    return found, scores


def _blocks(vectors: list[tuple[int, np.ndarray, np.ndarray]], are_movies: bool) -> pa.RecordBatch:
    """A row per (group, ids, matrix), with ids and factors as bytes."""
    groups = pa.array([group for group, _, _ in vectors], pa.int32())
    ids, matrices = (pa.array([block[i].tobytes() for block in vectors], pa.binary()) for i in (1, 2))
    return pa.RecordBatch.from_arrays([groups, pa.array([are_movies] * len(vectors), pa.bool_()), ids, matrices], BLOCK_COLUMNS)


CONE_SCHEMA = pa.schema([("cone", pa.int32()), ("n", pa.int64()), ("width", pa.float64()), ("step", pa.float64())])
BLOCK_SCHEMA, BLOCK_COLUMNS = "group_id INT, is_movie BOOLEAN, ids BINARY, matrix BINARY", ["group_id", "is_movie", "ids", "matrix"]


def _vectors(blocks: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(ids ascending, float64 matrix) of the vectors in some blocks."""
    ids = np.frombuffer(b"".join(ids for ids, _ in blocks), np.int64)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.frombuffer(b"".join(matrix for _, matrix in blocks)).reshape(len(ids), -1)[order]


def _rank_groups(k: int, movie_block: int, max_cells: int, decimals: int | None):
    """mapInArrow function: the lists of each group's users. A group's users come before its movies."""

    def lists(users, movies):
        (user_ids, users), (ids, matrix) = _vectors(users), _vectors(movies)
        kept = listable(ids, matrix, k)
        ids, matrix = ids[kept], matrix[kept]
        found, scores = _best_movies(users, matrix, k, max_cells, decimals)
        return user_ids, ids, matrix, found, scores

    def rank(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            users, movies, held = [], [], 0
            for _, is_movie, ids, matrix in group:
                if not is_movie:
                    users.append((ids, matrix))
                    continue
                if users and movies and held + len(ids) // 8 > movie_block:
                    # Only movies on some list so far can be on one in the end.
                    _, known, vectors, found, _ = lists(users, movies)
                    kept = np.unique(found)
                    movies, held = [(known[kept].tobytes(), vectors[kept].tobytes())], 0
                movies.append((ids, matrix))
                held += len(ids) // 8
            if users and movies:
                user_ids, ids, _, found, scores = lists(users, movies)
                n, width = found.shape
                columns = [np.repeat(user_ids, width).astype(np.int32), np.tile(np.arange(1, width + 1, dtype=np.int32), n)]
                columns += [ids[found].reshape(-1).astype(np.int32), scores.reshape(-1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["user_id", "rank", "movie_id", "score"])

    return rank


def top_k_per_user(
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    user_block: int = USER_BLOCK,
    movie_block: int = MOVIE_BLOCK,
    max_cells: int = DEFAULT_MAX_CELLS,
    decimals: int | None = None,
) -> DataFrame:
    """Exact top-k: for each user, the k movies with the highest dot-product score.

    ``users(user_id, features)``; ``movies(movie_id, features)``. Returns ``user_id, rank,
    movie_id, score``; every user gets min(k, number of movies) rows and already-rated movies are
    not excluded. Scores that are equal after rounding to ``decimals`` count as ties.
    ``users`` is read several times: store it first if it is costly, or not the same each time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    users = users.select(F.col("user_id").cast("int").alias("user_id"), "features")
    movies = movies.select(F.col("movie_id").cast("int").alias("movie_id"), "features")
    n_cones = min(MAX_CONES, 4 * users.count() // user_block + 1)
    _, sample = _arrow_vectors(users.orderBy(F.xxhash64("user_id"), "user_id").limit(n_cones).toArrow(), "user_id")
    centers, step = _directions(sample), 0.0 if decimals is None else 10.0**-decimals

    def with_cones(batches):
        """(ids, matrix, cones) of the users, many at a time and by the center nearest to them; those without a
        direction to speak of come last."""
        for table in _tables(batches, user_block):
            ids, matrix = _arrow_vectors(table, "user_id")
            nearest = _nearest(matrix, centers)
            nearest[np.linalg.norm(matrix, axis=1) <= 1000 * step] = len(centers)
            order = np.argsort(nearest, kind="stable")
            yield ids[order], matrix[order], nearest[order]

    def measure(batches):
        for _, matrix, nearest in with_cones(batches):
            widths = _widths(matrix, np.vstack([centers, np.zeros_like(centers[:1])])[nearest], step)
            found, starts = np.unique(nearest, return_index=True)
            columns = [found, np.diff(starts, append=len(nearest)), *(np.maximum.reduceat(w, starts) for w in widths)]
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, CONE_SCHEMA)], schema=CONE_SCHEMA)

    measured = users.mapInArrow(measure, "cone INT, n BIGINT, width DOUBLE, step DOUBLE").groupBy("cone")
    # At most one row per center and one more.
    cones = measured.agg(F.sum("n").alias("n"), F.max("width").alias("width"), F.max("step").alias("step")).orderBy("cone").collect()
    # A cone of many users is several groups, numbered from its first.
    sizes = {row.cone: -(-row.n // user_block) for row in cones}
    firsts = dict(zip(sizes, itertools.accumulate(sizes.values(), initial=0)))
    n_groups = max(1, sum(sizes.values()))

    def deal_users(batches):
        for ids, matrix, nearest in with_cones(batches):
            first, size = (np.array([numbers.get(cone, 0) for cone in range(len(centers) + 1)])[nearest] for numbers in (firsts, sizes))
            # The upper bits of a product with a large odd number spread any pattern of ids.
            groups = first + ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)
            order = np.argsort(groups, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
            yield _blocks([(int(groups[part[0]]), ids[part], matrix[part]) for part in parts], are_movies=False)

    def deal_movies(batches):
        held = list(batches)
        if not sum(batch.num_rows for batch in held):
            return
        ids, matrix = _arrow_vectors(pa.Table.from_batches(held))
        kept = listable(ids, matrix, k)
        ids, matrix = ids[kept], matrix[kept]
        for row in cones:
            center = centers[row.cone] if row.cone < len(centers) else np.zeros(matrix.shape[1])
            kept = contenders(matrix, center, row.width, row.step, k)
            for part in range(sizes[row.cone]):
                yield _blocks([(firsts[row.cone] + part, ids[kept], matrix[kept])], are_movies=True)

    catalog = movies.repartition(movies.count() // movie_block + 1)
    blocks = users.mapInArrow(deal_users, BLOCK_SCHEMA).union(catalog.mapInArrow(deal_movies, BLOCK_SCHEMA))
    grouped = blocks.repartitionById(n_groups, "group_id").sortWithinPartitions("group_id", "is_movie")
    return grouped.mapInArrow(_rank_groups(k, movie_block, max_cells, decimals), TOPK_SCHEMA)


def _unit(features):
    """The vector scaled to length 1; null for a zero vector."""
    norm = F.sqrt(dot(features, features))
    return F.when(norm > 0, F.transform(features, lambda x: x.cast("double") / norm))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors scaled to length 1, so that dot products are cosines; zero vectors are left out."""
    return vectors.withColumn("features", _unit(F.col("features"))).where(F.col("features").isNotNull())


def _centroid_scorer(broadcast_centroids, candidates: int, max_cells: int):
    """mapInPandas function: per movie batch, each centroid's best ``candidates`` movies."""

    def score(batches):
        cids, cmat = broadcast_centroids.value
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["movie_id"].to_numpy().astype(np.int64)
            mat = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            order = np.argsort(ids, kind="stable")
            ids, mat = ids[order], mat[order]
            s = cmat @ mat.T + 0.0  # centroids x movies in this batch
            cols = top_indices(s, min(candidates, len(ids)))
            kk = cols.shape[1]
            yield pd.DataFrame(
                {
                    "cluster": np.repeat(cids, kk).astype(np.int32),
                    "movie_id": ids[cols].reshape(-1).astype(np.int32),
                    "cscore": np.take_along_axis(s, cols, axis=1).reshape(-1),
                }
            )

    return score


def _candidate_scorer(broadcast_lists, k: int, max_cells: int):
    """mapInPandas function: score each user against its cluster's candidate movies."""

    def score(batches):
        lists = broadcast_lists.value
        for pdf in batches:
            if pdf.empty:
                continue
            for cluster, group in pdf.groupby("cluster", sort=False):
                ids, mat = lists[int(cluster)]
                n = len(ids)
                if n == 0:
                    continue
                kk = min(k, n)
                users = np.stack(group["features"].to_numpy()).astype(np.float64)
                uid = group["user_id"].to_numpy().astype(np.int32)
                step = max(1, max_cells // n)
                for start in range(0, len(users), step):
                    s = users[start : start + step] @ mat.T + 0.0
                    cols = top_indices(s, kk)
                    rows = len(s)
                    yield pd.DataFrame(
                        {
                            "user_id": np.repeat(uid[start : start + rows], kk),
                            "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), rows),
                            "movie_id": ids[cols].reshape(-1).astype(np.int32),
                            "score": np.take_along_axis(s, cols, axis=1).reshape(-1),
                        }
                    )

    return score


def approx_top_k_per_user(
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    clusters: int = 64,
    candidates: int | None = None,
    seed: int = 0,
    max_iter: int = 10,
    max_cells: int = DEFAULT_MAX_CELLS,
) -> DataFrame:
    """Approximate top-k without scoring every user and movie pair.

    Returns ``user_id, rank, movie_id, score`` like ``top_k_per_user``: scores are exact dot
    products and each user gets min(k, number of movies) distinct movies; only the choice of
    movies is approximate. ``clusters`` x ``candidates`` bounds what is broadcast. By default the
    lists grow with the cube root of the catalog (200 for 3,000 movies, 2,000 for 3 million), which
    keeps the quality level as the catalog grows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if candidates is None:
        candidates = max(k, 200, round(200 * (movies.count() / 3000) ** (1 / 3)))
    if candidates < k:
        raise ValueError("candidates must be at least k")
    spark = users.sparkSession
    sc = spark.sparkContext
    users = users.select(F.col("user_id").cast("int").alias("user_id"), "features")
    movies = movies.select(F.col("movie_id").cast("int").alias("movie_id"), "features")

    # 1. Cluster user directions (a user's ranking depends only on its direction).
    unit = users.withColumn("_dir", array_to_vector(F.coalesce(_unit(F.col("features")), F.col("features"))))
    km = KMeans(k=clusters, seed=seed, maxIter=max_iter, featuresCol="_dir", predictionCol="cluster")
    model = km.fit(unit.select("_dir"))
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    cids = np.arange(len(centers), dtype=np.int64)

    # 2. Each centroid's best movies: partial winners per movie partition, then a global cut.
    bc = sc.broadcast((cids, centers))
    partial = movies.mapInPandas(
        _centroid_scorer(bc, candidates, max_cells), "cluster INT, movie_id INT, cscore DOUBLE"
    )
    # Two cuts keep every ranking group bounded however many movie partitions there are: first
    # per (cluster, bucket of movie ids), then per cluster over at most CUT_BUCKETS lists.
    order = [F.desc("cscore"), F.asc("movie_id")]
    bucketed = partial.withColumn("_b", F.pmod(F.hash("movie_id"), F.lit(CUT_BUCKETS)))
    w1 = Window.partitionBy("cluster", "_b").orderBy(*order)
    cut = bucketed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= candidates).drop("_r", "_b")
    w2 = Window.partitionBy("cluster").orderBy(*order)
    best = cut.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= candidates)
    # At most clusters x candidates rows, whatever the data size: safe to ship to every task.
    chosen = best.join(movies, "movie_id").select("cluster", "movie_id", "features").toArrow()
    cluster_of = chosen.column("cluster").to_numpy()
    ids, mat = _arrow_vectors(chosen)
    lists = {}
    for c in cids:
        pick = np.flatnonzero(cluster_of == c)
        order = pick[np.argsort(ids[pick], kind="stable")]
        lists[int(c)] = (ids[order], mat[order] if len(order) else np.zeros((0, 0)))
    lists_bc = sc.broadcast(lists)

    # 3. Each user scores only its cluster's candidates and keeps the k best.
    assigned = model.transform(unit).select("user_id", "features", F.col("cluster").cast("int").alias("cluster"))
    return assigned.mapInPandas(_candidate_scorer(lists_bc, k, max_cells), TOPK_SCHEMA)

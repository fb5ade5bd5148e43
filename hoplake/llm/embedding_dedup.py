"""Near-duplicate embedding detection using random-hyperplane LSH and exact cosine similarity."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm.arrays import to_list_array, to_raw_bytes, sum_by_code
from hoplake.llm.components import UnionFind, connected_components
from hoplake.llm.corpus import stored_result
from hoplake.llm.hyperplanes import NO_BALL, Balls, HyperplaneHasher, unit_vectors
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize

_BUCKET = ["dimension", "table", "code"]
_TILE = [*_BUCKET, "left", "right"]
_VECTOR_BATCH_SIZE = 2048


@stored_result
def embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    bucket_rows: int = 512,
    tile_rows: int = 2048,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links`` and ``component_id``, its smallest reachable id.

    Two rows are linked if they share an LSH bucket and their ``embedding`` cosine similarity is at
    least ``threshold`` in double precision. The code length targets ``bucket_rows`` per bucket on
    average. The number of hash tables is chosen to find a pair at the threshold with probability
    ``recall``; closer pairs have higher recall. Each task compares two blocks of ``tile_rows``.
    Only a 32-byte sketch is shuffled to every table; full vectors are joined in only for
    candidates.

    Dense clusters avoid pairwise comparison. Identical vectors are deduplicated first. A sample of
    ``sample_rows`` locates clusters of near duplicates, and the links within a ball around each
    cluster centre follow from the triangle inequality.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate ids count once, using the greatest vector.
    Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    rows = materialize(
        rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "rows"
    )
    unique_vectors = rows.filter(_is_valid_vector(F.col("embedding"))).groupBy(
        "embedding"
    )
    unique_vectors = unique_vectors.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    unique_vectors = materialize(unique_vectors, "classes")

    hasher = HyperplaneHasher.for_buckets(
        unique_vectors.count() / bucket_rows, threshold, recall, seed
    )
    sample = (
        unique_vectors.orderBy(F.xxhash64("node"), "node").limit(sample_rows).toArrow()
    )
    balls = Balls.around_crowds(sample["embedding"].combine_chunks(), threshold)
    hashed = materialize(_hash(unique_vectors, hasher, balls), "hashed")

    sketches = _assign_tiles(hashed, tile_rows)
    candidates = sketches.groupBy(*_TILE).applyInArrow(
        lambda tile: _filter_by_sketch(tile, hasher),
        sketches.drop("ball", "sketch").schema,
    )
    tiles = candidates.join(hashed.drop("sketch").hint("merge"), "node").groupBy(*_TILE)
    schema = "node long, root long, n_links long"
    matches = tiles.applyInArrow(
        lambda tile: _link_similar_vectors(tile, threshold), schema
    )
    matches = materialize(matches.unionByName(_ball_links(hashed)), "found")
    edges = (
        matches.filter(F.col("node") != F.col("root"))
        .select("root", "node")
        .toDF("a", "b")
    )
    components = connected_components(materialize(edges.distinct(), "links"))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    duplicate_groups = unique_vectors.filter(F.col("copies") > 1)
    members = lookup_join(
        rows, duplicate_groups, ["embedding"], spread_by="vec_id", how="left"
    )
    members = members.select(
        "vec_id", F.coalesce("node", "vec_id").alias("node"), "copies"
    )
    linked_nodes = degrees.join(components.hint("shuffle_hash"), "node")
    return lookup_join(
        members, linked_nodes, ["node"], spread_by="vec_id", how="left"
    ).select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        F.coalesce("component", "node").alias("component_id"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _hash(vectors: DataFrame, hasher: HyperplaneHasher, balls: Balls) -> DataFrame:
    """Add each vector's ``codes``, ``sketch`` and ``ball``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
                sub_batch = batch.slice(offset, _VECTOR_BATCH_SIZE)
                for mask, normalised in unit_vectors(sub_batch["embedding"]):
                    codes, sketches = hasher.hash(normalised)
                    new_columns = (
                        to_list_array(
                            codes.ravel(),
                            np.arange(len(normalised) + 1) * hasher.n_tables,
                        ),
                        pa.array(map(bytes, sketches), pa.binary()),
                        balls.of(normalised),
                    )
                    yield pa.record_batch(
                        [*sub_batch.filter(mask), *new_columns], names=schema.names
                    )

    dtypes = {"codes": "array<int>", "sketch": "binary", "ball": "int"}
    schema = vectors.withColumns(
        {name: F.lit(None).cast(dtypes[name]) for name in dtypes}
    ).schema
    return vectors.mapInArrow(hash_batches, schema)


def _assign_tiles(hashed: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each sketch to its tiles, which are pairs of blocks with ``left`` <= ``right``.

    Most buckets have one block and one tile. In an oversized bucket, the vectors of the largest
    ball get separate blocks, numbered after the others, that need no comparison with each other.
    """
    entries = hashed.select(
        "*",
        F.size("embedding").alias("dimension"),
        F.posexplode("codes").alias("table", "code"),
    )
    ball_by_size = F.when(F.col("ball") != NO_BALL, F.struct("count", "ball"))
    core_rows = F.coalesce("core.count", F.lit(0))
    oversized_buckets = (
        entries.groupBy(*_BUCKET, "ball")
        .count()
        .groupBy(*_BUCKET)
        .agg(F.sum("count").alias("rows"), F.max(ball_by_size).alias("core"))
        .filter(F.col("rows") > tile_rows)
        .select(
            *_BUCKET,
            F.col("core.ball").alias("core_ball"),
            F.ceil((F.col("rows") - core_rows) / tile_rows).alias("outer_blocks"),
            F.ceil(core_rows / tile_rows).alias("core_blocks"),
        )
    )
    entries = lookup_join(
        entries, oversized_buckets, _BUCKET, spread_by="node", how="left"
    )
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    n_core = F.coalesce("core_blocks", F.lit(0))
    in_core = F.col("ball").eqNullSafe(F.col("core_ball"))
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_outer + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    return (
        entries.filter(n_outer > 0)
        .withColumns({"block": block, "other": F.explode(paired_blocks)})
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .select(*_TILE, "block", "node", "ball", "sketch")
    )


def _pairs(
    tile: pa.Table, predicate: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs across a tile's blocks that match ``predicate``, except same-ball pairs."""
    block = tile["block"].to_numpy()
    ball = tile["ball"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    is_match = predicate(left, right) & (
        (ball[left, None] != ball[right]) | (ball[right] == NO_BALL)
    )
    a, b = np.nonzero(
        np.triu(is_match, 1) if tile["left"][0] == tile["right"][0] else is_match
    )
    return left[a], right[b]


def _filter_by_sketch(tile: pa.Table, hasher: HyperplaneHasher) -> pa.Table:
    """Keep the rows of a tile whose sketch is close to another row's in Hamming distance."""
    sketches = to_raw_bytes(tile["sketch"].combine_chunks())[0].reshape(
        tile.num_rows, -1
    )
    a, b = _pairs(
        tile, lambda left, right: hasher.seem_close(sketches[left], sketches[right])
    )
    is_candidate = np.zeros(tile.num_rows, bool)
    is_candidate[a] = is_candidate[b] = True
    return tile.filter(is_candidate).drop_columns(["ball", "sketch"])


def _link_similar_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and local component root of each linked vector in a tile."""
    ((_, normalised),) = unit_vectors(tile["embedding"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    a, b = _pairs(
        tile, lambda left, right: normalised[left] @ normalised[right].T >= threshold
    )
    # Count each pair only in the first hash table where it collides.
    codes = tile["codes"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    for earlier_codes in codes.T[: tile["table"][0].as_py()]:
        is_new = earlier_codes[a] != earlier_codes[b]
        a, b = a[is_new], b[is_new]

    union_find = UnionFind(len(nodes))
    union_find.link(a, b)
    n_links = sum_by_code(a, copies[b], len(nodes)) + sum_by_code(
        b, copies[a], len(nodes)
    )
    result = pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _ball_links(hashed: DataFrame) -> DataFrame:
    """Return the links within each ball. There are at most ``MAX_BALLS`` balls to broadcast."""
    members = hashed.filter(F.col("ball") != NO_BALL).select("ball", "node", "copies")
    totals = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    n_links = (F.col("all") - F.col("copies")).alias("n_links")
    return members.join(F.broadcast(totals), "ball").select("node", "root", n_links)

"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily.

Every vector starts with the nearest of a few hundred others around a common
pivot. Then, again and again, all vectors that hold the same neighbour are
compared with each other, since a neighbour's neighbour is likely a neighbour.
A query walks the graph from a few entry points. Each step opens all of the
nearest vectors found that are not open yet, until the best ones are all open.

Building and walking use vectors of one byte per component; results are
measured on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.grouped import first_rows, places, whole_groups
from roadlake.llm.shards import hashed_sample
from roadlake.llm.topk import usable
from roadlake.workspace import new_folder

DEGREE = 32
PIVOTS = 256
CELL = 512  # vectors compared with each other at the start
STARTS = 8  # groupings by other pivots at the start; they cost far less than a round of meetings
START_BEST = 12  # neighbours a vector takes from each of them
MEETING = 64  # holders of one neighbour compared at once; more are dealt into several meetings
CROWD = 50_000  # holders of one neighbour that one task deals with
SETTLED = 0.02  # share of new neighbours below which the graph is done
ENTRIES = 32
BEAM = 160  # nearest vectors kept during a walk
GRAPH = "id long, code binary, neighbours array<long>, distances array<float>, fresh int"


def encode(vector: np.ndarray) -> np.ndarray:
    """Rows as a 4-byte scale and one signed byte per component."""
    scale = (np.abs(vector).max(axis=1, keepdims=True) / 127).astype("<f4")
    scale = np.where(scale > 0, scale, np.float32(1e-45))
    code = np.rint(vector / scale).clip(-127, 127).astype(np.int8)
    return np.concatenate([scale.view(np.uint8), code.view(np.uint8)], axis=1)


def decode(codes: np.ndarray) -> np.ndarray:
    return codes[:, 4:].view(np.int8) * np.ascontiguousarray(codes[:, :4]).view("<f4")


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """Codes as rows; shorter ones end with zeros, which leave distances between equally long ones as they are."""
    raw = column.to_pylist()
    width = max(map(len, raw), default=0)
    return np.frombuffer(b"".join(code.ljust(width, b"\0") for code in raw), np.uint8).reshape(len(raw), width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` and ``b``, over any leading dimensions."""
    with np.errstate(over="ignore", invalid="ignore"):
        squares = (a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :]
        found = np.maximum(squares - 2 * (a @ np.swapaxes(b, -1, -2)), 0)
    return np.nan_to_num(found, nan=np.inf, posinf=np.inf)


def _meet(table: pa.Table, size: int, best: int) -> pa.RecordBatch:
    """Compare the vectors of each group, ``size`` at a time; report each one's nearest others that improve on what it has."""
    group, ids, worst = (table[c].to_numpy() for c in ("group", "id", "worst"))
    codes = _codes(table["code"])
    first = first_rows(group)
    members = np.repeat(np.diff(np.append(first, len(ids))), np.diff(np.append(first, len(ids))))
    first = first_rows(group, places(first, len(ids)) * -(-members // size) // members)
    sizes = np.diff(np.append(first, len(ids)))
    found = []
    for size in np.unique(sizes[sizes > 1]):
        for some in np.array_split(first[sizes == size], max(1, np.count_nonzero(sizes == size) * size * size // 2_000_000)):
            rows = some[:, None] + np.arange(size)
            vectors = decode(codes[rows.ravel()]).reshape(len(some), size, -1)
            distance = _distances(vectors, vectors)
            distance[:, np.arange(size), np.arange(size)] = np.inf
            distance[ids[rows][:, :, None] == ids[rows][:, None, :]] = np.inf
            keep = min(best, size - 1)
            near = np.argpartition(distance, keep - 1, axis=2)[:, :, :keep]
            value = np.take_along_axis(distance, near, axis=2)
            g, i, j = np.nonzero(value < worst[rows][:, :, None])
            found.append((ids[rows[g, i]], ids[rows[g, near[g, i, j]]], value[g, i, j]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * 3
    types = (np.int64, np.int64, np.float32)
    return pa.record_batch([c.astype(t) for c, t in zip(columns, types, strict=True)], names=["id", "other", "distance"])


def _compare(members: DataFrame, size: int, best: int, step: int) -> DataFrame:
    """Pairs (id, other, distance) found among ``members`` (key, id, code, worst) of the same key.

    About ``size`` members meet at once, dealt anew in each step. The few keys
    with more than ``CROWD`` members are spread over several tasks.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 50_000):
            yield _meet(table, size, best)

    crowded = members.groupBy("key").agg(F.ceil(F.count("*") / CROWD).alias("parts")).where("parts > 1")
    deal = F.xxhash64("id", F.lit(step))
    part = F.pmod(F.xxhash64("id", "key", F.lit(step)), F.coalesce("parts", F.lit(1)))
    dealt = members.join(F.broadcast(crowded), "key", "left").select(
        F.xxhash64("key", part).alias("group"), deal.alias("deal"), "id", "code", "worst"
    )
    dealt = dealt.repartition("group").sortWithinPartitions("group", "deal")
    return dealt.mapInArrow(meet, "id long, other long, distance float")


def _keep_nearest(graph: DataFrame, pairs: DataFrame, degree: int) -> DataFrame:
    """Merge new pairs into the graph, ``degree`` nearest neighbours a vector."""
    old = graph.select("id", "code", F.explode_outer(F.arrays_zip("neighbours", "distances")).alias("n")).select(
        "id", "code", F.col("n.neighbours").alias("other"), F.col("n.distances").alias("distance")
    )
    # A vector's code travels once, on a row without a neighbour.
    known = old.where("other is not null").select("id", F.lit(None).cast("binary").alias("code"), "other", "distance", F.lit(0).alias("fresh"))
    own = graph.select("id", "code", F.lit(None).cast("long"), F.lit(None).cast("float"), F.lit(0))
    new = pairs.select("id", F.lit(None).cast("binary"), "other", "distance", F.lit(1))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "id"):
            own = pc.is_valid(table["code"])
            codes, ids = table["code"].filter(own), table["id"].filter(own).to_numpy()
            rest = table.filter(pc.invert(own))
            node, other, distance, fresh = (rest[c].to_numpy() for c in ("id", "other", "distance", "fresh"))
            order = np.lexsort((fresh, other, node))
            order = order[first_rows(node[order], other[order])]
            order = order[np.lexsort((other[order], distance[order], node[order]))]
            order = order[places(first_rows(node[order]), len(order)) < degree]
            ends = np.searchsorted(node[order], ids, side="right")
            starts = np.searchsorted(node[order], ids)
            offsets = pa.array(np.append(starts, ends[-1:] if len(ends) else [0]), pa.int32())
            counts = np.concatenate([[0], np.cumsum(fresh[order])])
            yield pa.record_batch(
                [
                    pa.array(ids), codes.combine_chunks(), pa.ListArray.from_arrays(offsets, pa.array(other[order])),
                    pa.ListArray.from_arrays(offsets, pa.array(distance[order])),
                    pa.array(counts[ends] - counts[starts], pa.int32()),
                ],
                names=["id", "code", "neighbours", "distances", "fresh"],
            )

    rows = known.union(own).union(new).repartition("id").sortWithinPartitions("id")
    return rows.mapInArrow(keep, GRAPH)


def build_graph(spark: SparkSession, vectors: DataFrame, degree: int = DEGREE) -> DataFrame:
    """The neighbour graph of ``vectors`` (id, v: distinct vectors of finite components), one row a vector."""
    folder = new_folder(spark, "neighbour-graph")

    def kept(step: int, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [encode(np.array([v], np.float64))[0].tobytes() for v in batch["v"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(codes, pa.binary())], names=["id", "code"])

    coded = vectors.select("id", "v").mapInArrow(code, "id long, code binary")
    graph = kept(0, coded.selectExpr("*", "array() neighbours", "array() distances", "0 fresh").selectExpr(
        "id", "code", "cast(neighbours as array<long>) neighbours", "cast(distances as array<float>) distances", "fresh"
    ))
    count = graph.count()
    chosen = hashed_sample(graph, "id", PIVOTS * STARTS).select("code").toArrow()["code"].to_pylist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch["code"].to_pylist()
            widths = np.array([len(c) for c in raw])
            for start in range(STARTS):
                cell = np.zeros(len(raw), np.int64)
                for width in np.unique(widths):
                    pivots = [c for c in chosen[start::STARTS] if len(c) == width]
                    rows = np.flatnonzero(widths == width)
                    if pivots:
                        points = decode(np.frombuffer(b"".join(raw[i] for i in rows), np.uint8).reshape(len(rows), -1))
                        around = decode(np.frombuffer(b"".join(pivots), np.uint8).reshape(len(pivots), -1))
                        cell[rows] = _distances(points, around).argmin(axis=1)
                    cell[rows] += (width * STARTS + start) * PIVOTS
                yield pa.record_batch([batch["id"], batch["code"], pa.array(cell)], names=["id", "code", "key"])

    cells = graph.select("id", "code").mapInArrow(assign, "id long, code binary, key long")
    members = cells.withColumn("worst", F.lit(float("inf")).cast("float"))
    graph, step = kept(1, _keep_nearest(graph, _compare(members, CELL, START_BEST, 0), degree)), 1
    while True:
        worst = F.when(F.size("distances") < degree, float("inf")).otherwise(F.element_at("distances", -1))
        members = graph.select(
            F.explode(F.concat(F.array("id"), "neighbours")).alias("key"), "id", "code", worst.cast("float").alias("worst")
        )
        step += 1
        graph = kept(step, _keep_nearest(graph, _compare(members, MEETING, 4, step), degree))
        if (graph.agg(F.sum("fresh")).first()[0] or 0) <= SETTLED * degree * count:
            return graph


def walk(spark: SparkSession, queries: DataFrame, graph: DataFrame) -> DataFrame:
    """``(query_id, id)`` of the ``BEAM`` vectors nearest to each query (query_id, code) that a greedy walk finds."""
    folder = new_folder(spark, "graph-walk")
    entries = hashed_sample(graph, "id", ENTRIES).select("id", "code").toArrow()
    entry_ids, entry_codes = entries["id"].to_numpy(), entries["code"].to_pylist()
    state_type = "query_id long, code binary, ids array<long>, distances array<float>, opened array<boolean>"

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for code in batch["code"].to_pylist():
                fit = [i for i, c in enumerate(entry_codes) if len(c) == len(code)]
                own = decode(np.frombuffer(code, np.uint8)[None])
                to = decode(np.frombuffer(b"".join(entry_codes[i] for i in fit), np.uint8).reshape(len(fit), len(code)))
                distance = _distances(own, to)[0]
                order = np.argsort(distance, kind="stable")
                rows.append((entry_ids[fit][order], distance[order], np.zeros(len(fit), bool)))
            yield _state(batch["query_id"], batch["code"], rows)

    # A query that is itself indexed also enters at its own vector.
    state = queries.mapInArrow(start, state_type)
    inside = graph.select(F.col("id").alias("query_id"), F.lit(True).alias("indexed"))
    state = state.join(inside, "query_id", "left").select(
        "query_id", "code",
        F.when(F.col("indexed"), F.concat(F.array("query_id"), "ids")).otherwise(F.col("ids")).alias("ids"),
        F.when(F.col("indexed"), F.concat(F.array(F.lit(0.0).cast("float")), "distances")).otherwise(F.col("distances")).alias("distances"),
        F.when(F.col("indexed"), F.concat(F.array(F.lit(False)), "opened")).otherwise(F.col("opened")).alias("opened"),
    )
    step = 0
    state.write.parquet(f"{folder}/0")
    state = spark.read.parquet(f"{folder}/0")
    links = graph.select(F.col("id").alias("at"), F.explode("neighbours").alias("id")).join(graph.select("id", "code"), "id")
    links = links.groupBy("at").agg(F.collect_list(F.struct("id", "code")).alias("links"))  # at most DEGREE each
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, distances = [], []
            for code, found in zip(batch["query_code"].to_pylist(), batch["links"].to_pylist(), strict=True):
                codes = np.frombuffer(b"".join(x["code"] for x in found), np.uint8).reshape(len(found), -1)
                ids.append([x["id"] for x in found])
                distances.append(_distances(decode(np.frombuffer(code, np.uint8)[None]), decode(codes))[0])
            columns = [batch["query_id"], pa.array(ids, pa.list_(pa.int64())), pa.array(distances, pa.list_(pa.float32()))]
            yield pa.record_batch(columns, names=["query_id", "ids", "distances"])

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            names = ("ids", "distances", "new_ids", "new_distances")
            for old, distance, new, further in zip(*(batch[c].to_pylist() for c in names), strict=True):
                ids = np.concatenate([np.array(old, np.int64), *(np.array(x, np.int64) for x in new or [])])
                value = np.concatenate([distance, *(further or [])]).astype(np.float32)
                opened = np.arange(len(ids)) < len(old)
                first = np.unique(ids, return_index=True)[1]
                order = first[np.lexsort((ids[first], value[first]))][:BEAM]
                rows.append((ids[order], value[order], opened[order]))
            yield _state(batch["query_id"], batch["code"], rows)

    while state.where(F.exists("opened", lambda x: ~x)).limit(1).count():
        closed = F.filter(F.arrays_zip("ids", "opened"), lambda x: ~x["opened"])["ids"]
        front = state.select("query_id", F.col("code").alias("query_code"), F.explode(closed).alias("at"))
        reached = front.join(links, "at").select("query_id", "query_code", "links")
        reached = reached.mapInArrow(measure, "query_id long, ids array<long>, distances array<float>")
        found = reached.groupBy("query_id").agg(
            F.collect_list("ids").alias("new_ids"), F.collect_list("distances").alias("new_distances")
        )  # at most BEAM lists each
        step += 1
        state.join(found, "query_id", "left").mapInArrow(advance, state_type).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
    return state.select("query_id", F.explode("ids").alias("id"))


def _state(query_id: pa.Array, code: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.float32(), pa.bool_())
    lists = [pa.array([r[i] for r in rows], pa.list_(t)) for i, t in enumerate(types)]
    return pa.record_batch([query_id, code, *lists], names=["query_id", "code", "ids", "distances", "opened"])


def nearest(
    spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id, rank, vec_id, score`` (Euclidean distance).

    Both inputs have ``id_column`` (long) and ``vector`` (array of numbers);
    other columns are ignored. A query's own id is no candidate; equal distances
    go to the smaller id. Vectors that are null, empty, zero, or hold a null or
    non-finite component take no part; vectors of different lengths are not
    compared. An id that occurs on several rows stands for the smallest of its
    vectors. Equal vectors are one point of the graph, so that many copies
    cannot close a group off from the rest.
    """

    def clean(df: DataFrame) -> DataFrame:
        kept = usable(df.select(F.col(id_column).alias("id"), F.col(vector).alias("v")), "v")
        kept = kept.where(F.col("id").isNotNull() & F.exists("v", lambda x: x != 0))
        return kept.groupBy("id").agg(F.min(F.col("v").cast("array<double>")).alias("v"))

    folder = new_folder(spark, "neighbours")
    clean(vectors).write.parquet(f"{folder}/vectors")
    indexed, asked = spark.read.parquet(f"{folder}/vectors"), clean(queries)
    points = indexed.groupBy("v").agg(F.min("id").alias("id"))
    graph = build_graph(spark, points, DEGREE)
    # The k + 1 smallest ids of equal vectors are all that a result can name.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    copies = indexed.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("v", F.col("id").alias("vec_id"))
    copies = copies.join(points, "v").select("id", "vec_id", "v")
    own = asked.join(points.withColumnRenamed("id", "point"), "v", "left")
    own = own.select(F.col("id").alias("asked"), F.coalesce("point", "id").alias("id"), "v")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [encode(np.array([v], np.float64))[0].tobytes() for v in batch["v"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(codes, pa.binary())], names=["query_id", "code"])

    starts = own.dropDuplicates(["id"]).select("id", "v").mapInArrow(code, "query_id long, code binary")
    found = walk(spark, starts, graph).withColumnRenamed("id", "near")
    pairs = own.join(found, F.col("id") == F.col("query_id")).select("asked", F.col("v").alias("q"), F.col("near").alias("id"))
    squares = F.aggregate(
        F.zip_with("q", "v", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x
    )
    scored = pairs.join(copies, "id").where("asked != vec_id").select(
        F.col("asked").alias("query_id"), "vec_id", F.sqrt(squares).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

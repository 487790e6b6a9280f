"""Shards of near equal bytes through fixed virtual slots and a stored, versioned slot map."""

from __future__ import annotations

import heapq
from collections import defaultdict
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alertlens.llm.batches import stored
from alertlens.session import run_folder

MAP_SCHEMA = "virtual_slot int, cell int, bytes bigint, n_rows bigint, shard int, first_row bigint"


class Load(NamedTuple):
    """Bytes and rows of one cell of a virtual slot."""

    virtual_slot: int
    cell: int
    bytes: int
    n_rows: int


def assign_slots(loads: list[Load], shards: int) -> dict[tuple[int, int], int]:
    """A first map: the heaviest cell that is left goes to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    to = {}
    for load in sorted(loads, key=lambda x: (-x.bytes, x.virtual_slot, x.cell)):
        held, shard = heapq.heappop(heap)
        to[load.virtual_slot, load.cell] = shard
        heapq.heappush(heap, (held + load.bytes, shard))
    return to


def assign_whole_slots(loads: list[Load], shards: int,
                       current: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """A map that keeps the cells of a slot together.

    It is a first map, or an edit of the ``current`` one that moves only what the balance needs.
    """
    units: dict[tuple[int, int], list[Load]] = defaultdict(list)
    for load in loads:
        units[load.virtual_slot, 0].append(load)
    sums = [Load(*unit, sum(x.bytes for x in held), sum(x.n_rows for x in held)) for unit, held in units.items()]
    if current:
        # Cells that come together again go where the heaviest known one is.
        known = {unit: current[x.virtual_slot, x.cell] for unit, held in units.items()
                 for x in sorted(held, key=lambda x: x.bytes) if (x.virtual_slot, x.cell) in current}
        to = rebalance_slots(known, sums, shards)
    else:
        to = assign_slots(sums, shards)
    return {(x.virtual_slot, x.cell): to[unit] for unit, held in units.items() for x in held}


def rebalance_slots(current: dict[tuple[int, int], int], loads: list[Load], shards: int,
                    tolerance: float = 0.01) -> dict[tuple[int, int], int]:
    """Edit a map for new loads or more shards, moving only what the balance needs.

    Cells move from the fullest shard to the emptiest, each time the largest that leaves both on
    their side of the mean, until every shard is within ``tolerance`` of it or no cell fits.  Cells
    that the map lacks, or whose shard is gone, are placed first, where the fewest bytes are.
    """
    held = dict.fromkeys(range(shards), 0)
    cells, to, new = defaultdict(list), {}, []
    for load in loads:
        shard = current.get((load.virtual_slot, load.cell))
        if shard is None or shard >= shards:
            new.append(load)
        else:
            held[shard] += load.bytes
            cells[shard].append(load)
            to[load.virtual_slot, load.cell] = shard
    for load in sorted(new, reverse=True, key=lambda x: x.bytes):
        shard = min(held, key=held.get)
        held[shard] += load.bytes
        cells[shard].append(load)
        to[load.virtual_slot, load.cell] = shard
    mean = sum(held.values()) / shards
    while True:
        full, free = max(held, key=held.get), min(held, key=held.get)
        gap = min(held[full] - mean, mean - held[free])
        fitting = [x for x in cells[full] if 0 < x.bytes <= gap]
        if max(held[full] - mean, mean - held[free]) <= tolerance * mean or not fitting:
            return to
        load = max(fitting, key=lambda x: x.bytes)
        cells[full].remove(load)
        cells[free].append(load)
        held[full] -= load.bytes
        held[free] += load.bytes
        to[load.virtual_slot, load.cell] = free


def write_map(spark: SparkSession, folder: str, version: int, loads: list[Load],
              to: dict[tuple[int, int], int]) -> None:
    """Store one version of the map.  ``first_row`` is where a cell's rows start within their shard."""
    rows, next_row = [], defaultdict(int)
    for load in sorted(loads):
        shard = to[load.virtual_slot, load.cell]
        rows.append((*load, shard, next_row[shard]))
        next_row[shard] += load.n_rows
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One version of the map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def newest_version(spark: SparkSession, folder: str) -> int:
    """The highest version of the map in ``folder``, 0 without any."""
    try:
        found = spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return found.agg(F.max("version")).first()[0] or 0


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = 4096, cells: int = 64,
                    map_folder: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Put every document into a shard so that the shards hold near equal bytes.

    A document's virtual slot is a hash of its text, so equal texts share a shard.  A slot with many
    times the usual number of rows is cut into ``cells`` by a hash of the id, so that several tasks
    number its rows; the cells stay in one shard.  A text whose copies outweigh a shard's fair share thus fills
    a shard beyond it, and the rest is balanced among the others.
    Bytes are summed per cell and the cells are assigned to shards.  If ``map_folder`` holds a map, made with
    the same ``slots`` and ``cells``, its newest version is edited for the new bytes and shards, so that few
    slots move.  The map is written there as the next version (by default as version 1 to a new folder
    under the shared root) and read back to place the rows.

    Returns ``doc_id, size, text_crc32, shard, row_in_shard, virtual_slot, map_version``; the rows of
    a shard are numbered from 0 without gaps.  Size is the text's UTF-8 bytes plus 1.  Null and empty texts weigh
    1; repeated rows are all placed; other columns are not read.
    """
    spark = docs.sparkSession
    value = F.coalesce(docs[text], F.lit(""))
    sized = stored(docs.select(
        docs[doc_id].alias("doc_id"), (F.octet_length(value) + 1).cast("bigint").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), F.xxhash64(value).alias("text_hash")), "shard-sizes")
    slot = F.pmod("text_hash", F.lit(slots)).cast("int")

    # At most one row per slot reaches the driver, then one per cell.
    per_slot = sized.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n_rows")).collect()
    all_rows = sum(r.n_rows for r in per_slot)
    heavy = sorted(r.slot for r in per_slot if r.n_rows > 16 * max(1, all_rows / slots))

    def cell() -> Column:
        own = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(cells)).cast("int")
        return F.when(F.col("virtual_slot").isin(heavy), own).otherwise(0) if heavy else F.lit(0)

    rows = sized.withColumn("virtual_slot", slot).withColumn("cell", cell())
    loads = [Load(*r) for r in rows.groupBy("virtual_slot", "cell")
             .agg(F.sum("size"), F.count(F.lit(1))).collect()]
    folder = map_folder or run_folder(spark, "slot-map")
    last = newest_version(spark, folder) if map_folder else 0
    current = {(r.virtual_slot, r.cell): r.shard for r in read_map(spark, folder, last).collect()} if last else None
    version = last + 1
    write_map(spark, folder, version, loads, assign_whole_slots(loads, shards, current))
    in_cell = Window.partitionBy("virtual_slot", "cell").orderBy("text_hash", "doc_id", "size")
    return (rows.withColumn("row", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(read_map(spark, folder, version).drop("bytes", "n_rows")), ["virtual_slot", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_row") + F.col("row")).cast("bigint").alias("row_in_shard"),
                    "virtual_slot", F.lit(version).alias("map_version")))

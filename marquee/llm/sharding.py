"""Spread documents over shards through fixed virtual slots.

Records hash into thousands of slots that never change.  Only the small map from
slots to shards does: it is built from the bytes each slot holds, stored as a
numbered version, and edited (a few slots moved) when shards have drifted apart
or their number changes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import workspace

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes long, first_place long"


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's size in bytes (one more than its text), checksum and virtual slot.

    The id alone decides the slot, so a document keeps it when its text changes;
    documents without an id are spread by their checksum.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(slots)).cast("int"))


def assign(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A slot-to-shard map whose shards hold nearly equal bytes.

    Slots that ``current`` does not place (or places on a shard that is gone) go,
    largest first, to the lightest shard.  Then single slots move from the
    heaviest to the lightest shard for as long as a move narrows their gap, so an
    existing map changes as little as balance needs.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if slot in sizes and shard < shards}
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard][slot] = sizes[slot]
    lightest = [(sum(slots.values()), shard) for shard, slots in enumerate(held)]
    heapq.heapify(lightest)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        total, shard = heapq.heappop(lightest)
        held[shard][slot] = sizes[slot]
        heapq.heappush(lightest, (total + sizes[slot], shard))
    totals = [sum(slots.values()) for slots in held]
    while shards > 1:
        high, low = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[high] - totals[low]
        movable = [slot for slot, size in held[high].items() if 0 < size < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[low][slot] = held[high].pop(slot)
        totals[high] -= sizes[slot]
        totals[low] += sizes[slot]
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def latest_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """The newest version number in a map folder and that version's rows."""
    versions = spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    return newest, versions.where(F.col("version") == newest).drop("version")


def write_map(rows: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write the map for slotted rows as the folder's next version and return it.

    ``rows`` come from :func:`slotted`.  The driver sees one row per virtual slot,
    a number fixed by the slot count, never by the data.
    """
    spark = rows.sparkSession
    totals = {r[0]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    version, current = latest_map(spark, folder) if exists else (0, None)
    kept = {r.virtual_slot: r.shard for r in current.collect()} if current else None
    shard_of = assign({slot: r[1] for slot, r in totals.items()}, shards, kept)
    places, lines = [0] * shards, []
    for slot, shard in sorted(shard_of.items()):
        lines.append((slot, shard, totals[slot][1], places[shard]))
        places[shard] += totals[slot][2]
    spark.createDataFrame(lines, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version + 1}")
    return latest_map(spark, folder)[1]


def sharded(docs: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Every document with its shard and its place in it.

    Places count from 0 without gaps in each shard: a slot's rows are numbered
    within the slot, after the rows of the shard's earlier slots.  Repeated rows
    are placed one after the other.  Shards are equal up to the size of one
    slot's smallest share, which no move between shards could improve.
    """
    rows = workspace.materialize(slotted(docs, slots))
    slot_map = write_map(rows, map_folder, shards).select("virtual_slot", "shard", "first_place")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("row", F.row_number().over(within) - 1)
        .join(slot_map, "virtual_slot")
        .withColumn("place", F.col("first_place") + F.col("row"))
        .drop("row", "first_place")
    )


def document_shards(spark: SparkSession, tables: str, map_folder: str | None = None) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; ``slot`` is the place in the shard."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    placed = sharded(docs, 8, map_folder or workspace.fresh_folder(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )

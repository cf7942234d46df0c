"""Shards of equal bytes by histogram sort.

Documents are sorted by a hash of their id, so every shard is also a random
sample.  The boundaries between shards are found without sorting: all tasks count
the bytes between candidate keys, the cells that hold a boundary are cut finer and
counted again, until each boundary is as close to its target as asked.  Only then
do the rows move, once.

A null text counts as empty.  Rows that agree in id and text stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.running_totals import KEY_BITS, cell_totals, hashed_key, with_cells, with_running_total
from tillroll.sources.tables import stored

PROBE_BITS = 12  # each cell is cut into 2**12 finer ones per round


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which a new shard begins.  ``rows`` has ``_key`` and ``size``.

    A boundary misses its target by ``tolerance`` of a shard at most, or by the
    bytes of a single key.  A round collects one row per non-empty probe:
    2**12 at first, then as many for each boundary still open.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    # Boundary number -> (first key of the cell that holds it, bytes below that cell).
    open_cells = {i: (0, 0) for i in range(1, shards)}
    bits = KEY_BITS
    while open_cells:
        finer = max(0, bits - PROBE_BITS)
        cells = sorted({start >> bits for start, _ in open_cells.values()})
        inside = rows.where(F.shiftright("_key", bits).isin(cells)) if bits < KEY_BITS else rows
        counted = inside.groupBy(F.shiftright("_key", finer).alias("probe")).agg(F.sum("size").alias("bytes")).collect()
        by_cell: dict[int, list[tuple[int, int]]] = {}
        for r in sorted(counted, key=lambda r: r.probe):
            by_cell.setdefault(r.probe >> (bits - finer), []).append((r.probe, r.bytes))
        for i, (start, below) in list(open_cells.items()):
            target = i * total / shards
            probe = start >> finer
            for probe, size in by_cell.get(start >> bits, []):
                if below + size > target:
                    break
                below += size
            else:
                probe, size = probe + 1, 0
            if target - below <= allowed or not size:
                found[i] = probe << finer
            elif below + size - target <= allowed or finer == 0:
                found[i] = (probe + (below + size - target < target - below or finer > 0)) << finer
            else:
                open_cells[i] = (probe << finer, below)
                continue
            del open_cells[i]
        bits = finer
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.001, overhead: int = 8) -> DataFrame:
    """Give each document a shard and a gapless slot in it.

    A document's size is the UTF-8 length of its text plus ``overhead``.  Returns
    doc_id, size, text_crc32, shard and slot.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(sized.withColumn("_key", hashed_key("doc_id", "text_crc32")))
    shard = F.lit(0)
    for key in splitters(rows, shards, tolerance):
        shard = shard + (F.col("_key") >= key).cast("int")
    placed = with_cells(rows.withColumn("shard", shard), rows.count())
    one = F.lit(1)
    return with_running_total(placed, cell_totals(placed, "shard", one), "shard", one, "slot", "doc_id", "size").drop("_key")

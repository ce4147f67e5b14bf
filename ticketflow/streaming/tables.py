"""Stored tables whose files are replaced in one step.

A table is a folder with ``parts``, each a folder of Parquet files that never
changes, and ``versions``, each a small file that lists the parts in force. New
rows are written beside the old ones; the next version, renamed into place,
switches readers over; only then are the files it replaced deleted. A job that
stops half way leaves the last version as it was. Two writers, such as a stream
and a job that packs its files, take turns: who comes second applies its change
to the version of the first.

Only files that the same process wrote are deleted. Replaced files of earlier
runs stay listed in the table (:meth:`StoredTable.sweep` returns them) for
whoever looks after the storage.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.session import shared_root

#: Parts that this process wrote.
_written: set[str] = set()

#: Versions before the last that readers may still be looking at.
KEPT_VERSIONS = 20
#: Rows of a table with one row per key in one part. More means larger files, less means less to rewrite for a few changed keys.
PART_ROWS = 500_000

_EMPTY = {"parts": [], "replaced": [], "batches": {}}


class StoredTable:
    """The table in the folder ``path``, with rows of ``schema``. A missing folder is an empty table.

    A part is a dict with its ``name``, the sizes of its ``files`` in bytes and whatever labels its
    writer gave it. One without files has no rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}".rstrip("/"))

    def _names(self, folder: str) -> list:
        path = self._at(folder)
        return list(self._files.listStatus(path)) if self._files.exists(path) else []

    def version(self) -> tuple[int, dict]:
        """The number and content of the version in force."""
        numbers = [int(f.getPath().getName()[:-5]) for f in self._names("versions") if f.getPath().getName().endswith(".json")]
        if not numbers:
            return 0, _EMPTY
        stream = self._files.open(self._at(f"versions/{max(numbers):012d}.json"))
        try:
            return max(numbers), json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def parts(self) -> list[dict]:
        return self.version()[1]["parts"]

    def read(self, parts: list[dict] | None = None) -> DataFrame:
        """The rows of ``parts``, or of the whole table."""
        folders = [f"{self.path}/parts/{part['name']}" for part in (self.parts() if parts is None else parts) if part["files"]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, by: str | None = None, **labels) -> list[dict]:
        """Write ``rows`` as new parts, not yet in force: one, or one for each value of the integer column ``by``."""
        name = uuid.uuid4().hex
        _written.add(f"{self.path}/parts/{name}")
        columns = [field.name for field in self.schema.fields]
        writer = rows.select(*columns).write if by is None else rows.select(*columns, F.col(by).alias("_by")).write.partitionBy("_by")
        writer.parquet(f"{self.path}/parts/{name}")
        if by is None:
            return [{"name": name, "files": self._sizes(name), **labels}]
        folders = [f.getPath().getName() for f in self._names(f"parts/{name}") if f.isDirectory()]
        return [{"name": f"{name}/{f}", "files": self._sizes(f"{name}/{f}"), by: int(f.split("=")[1]), **labels} for f in folders]

    def _sizes(self, name: str) -> list[int]:
        return [f.getLen() for f in self._names(f"parts/{name}") if f.getPath().getName().endswith(".parquet")]

    def commit(self, added: list[dict], replaced: list[dict] = (), batch: tuple[str, int] | None = None) -> None:
        """Put ``added`` in force in place of ``replaced``. ``batch`` records a stream's name and its last micro-batch."""
        gone = {part["name"] for part in replaced}

        def change(version: dict) -> dict:
            missing = gone - {part["name"] for part in version["parts"]}
            if missing:
                raise RuntimeError(f"another job replaced {len(missing)} parts of {self.path} first; run this one again")
            parts = [part for part in version["parts"] if part["name"] not in gone] + added
            batches = version["batches"] | (dict([batch]) if batch else {})
            return {"parts": parts, "replaced": version["replaced"] + sorted(gone), "batches": batches}

        self._switch(change)

    def _switch(self, change: Callable[[dict], dict]) -> None:
        while True:
            number, version = self.version()
            new = self._at(f"versions/{uuid.uuid4().hex}.tmp")
            stream = self._files.create(new, False)
            stream.write(bytearray(json.dumps(change(version)).encode()))
            stream.close()
            target = self._at(f"versions/{number + 1:012d}.json")
            if not self._files.exists(target) and self._files.rename(new, target):
                break
            self._files.delete(new, False)
        _written.add(target.toString())
        old = self._at(f"versions/{number - KEPT_VERSIONS:012d}.json")
        if old.toString() in _written:
            self._files.delete(old, False)

    def discard(self, parts: list[dict]) -> None:
        """Delete parts that this process wrote and never put in force."""
        for part in parts:
            self._files.delete(self._at(f"parts/{part['name']}"), True)

    def sweep(self) -> list[str]:
        """Delete the replaced parts that this process wrote; return the folders of those that it did not."""
        replaced = self.version()[1]["replaced"]
        own = [name for name in replaced if f"{self.path}/parts/{name.split('/')[0]}" in _written]
        for name in own:
            self._files.delete(self._at(f"parts/{name}"), True)
        if own:
            self._switch(lambda version: version | {"replaced": [name for name in version["replaced"] if name not in own]})
        return [f"{self.path}/parts/{name}" for name in replaced if name not in own]

    def append_batch(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Add the rows of a micro-batch. One that was added before its stream restarted is left as it is."""
        if self.version()[1]["batches"].get(stream, -1) < batch_id:
            self.commit(self.write(rows), batch=(stream, batch_id))


def pack(table: StoredTable, target: int = 128 << 20) -> None:
    """Pack files of less than half of ``target`` bytes into files of about that size, also while a stream appends.

    Parts committed later stay as they are. With one small file or none there is nothing to do. Readers that listed the
    replaced files before must have finished when :meth:`StoredTable.sweep` deletes them.
    """

    def fits(sizes: list[int]) -> bool:
        return sum(2 * size < target for size in sizes) <= 1 and all(size <= 2 * target for size in sizes)

    parts = table.parts()
    if fits([size for part in parts for size in part["files"]]):
        return
    covered = [part for part in parts if not part["files"] or any(2 * size < target or size > 2 * target for size in part["files"])]
    total = sum(size for part in covered for size in part["files"])
    while True:
        files = max(1, round(total / target))
        packed = table.write(table.read(covered).repartition(files))
        if fits(packed[0]["files"]) or files == 1:
            break
        # Rows take less space in large files, which shows only once they are written.
        table.discard(packed)
        total = min(sum(packed[0]["files"]), (files - 1) * target)
    table.commit(packed, covered)


def merge_rows(table: StoredTable, changed: DataFrame, keys: list[str], keep: Column | None = None, part_rows: int = PART_ROWS) -> None:
    """Put ``changed``, with one row per key, into ``table`` in place of earlier rows of those keys.

    Where ``keep`` isn't true, the key's row is only taken out. A part holds the keys whose hashes end in the same
    bits; its ``leaf`` is those bits with a 1 before them. Only parts with changed keys are rewritten, and one that
    outgrows ``part_rows`` is split by more bits, so a few changed keys rewrite little of a table of any size. The
    changed rows are checkpointed in the shared folder, so that what they are derived from is computed once.
    """
    spark = table.spark
    shared_root(spark)
    table.sweep()  # what the merge before this one replaced
    changed = changed.withColumn("_keep", F.lit(True) if keep is None else keep).checkpoint()
    old = {part["leaf"]: part for part in table.parts()}
    bits = {leaf: leaf.bit_length() - 1 for leaf in old or [1]}

    def leaf(width: Column) -> Column:
        size = F.expr("1L") * F.pow(F.lit(2), width).cast("long")
        return size + F.pmod(F.xxhash64(*keys), size)

    def placed(rows: DataFrame, widths: dict[int, int]) -> DataFrame:
        known = F.broadcast(spark.createDataFrame(list(widths.items()), "found long, width int"))  # a row for each part
        candidates = F.array(*[leaf(F.lit(level)) for level in sorted({leaf.bit_length() - 1 for leaf in widths})])
        return rows.withColumn("found", F.explode(candidates)).join(known, "found").withColumn("leaf", leaf(F.col("width")))

    counts = dict(placed(changed, bits).groupBy("found").count().collect())
    if not counts:
        return
    widths = {}
    for found, count in counts.items():
        rows = count + (old[found]["rows"] if old else 0)
        widths[found] = bits[found] + max(0, math.ceil(math.log2(rows / part_rows)))
    replaced = [old[found] for found in counts if old]
    kept = table.read(replaced).join(changed.select(*keys), keys, "left_anti")
    merged = kept.unionByName(changed.where("_keep").select(kept.columns))
    written = table.write(placed(merged, widths).repartition("leaf"), by="leaf")
    sizes = {}
    if written:
        folder = f"{table.path}/parts/{written[0]['name'].split('/')[0]}"
        sizes = dict(spark.read.parquet(folder).groupBy("_by").count().collect())
    for part in written:
        part["rows"] = sizes[part["leaf"]]
    for found, width in widths.items():
        below = [found - (1 << bits[found]) + (1 << width) + (step << bits[found]) for step in range(1 << (width - bits[found]))]
        written += [{"name": f"none-{leaf}", "files": [], "leaf": leaf, "rows": 0} for leaf in below if leaf not in sizes]
    table.commit(written, replaced)


def replace_where(table: StoredTable, erased: DataFrame, keys: list[str]) -> None:
    """Take the rows with the keys of ``erased`` out of ``table``, rewriting only the parts that hold some."""
    parts = {part["name"]: part for part in table.parts()}
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/parts/(.+)/[^/]+$", 1)
    hit = table.read().select(*keys, name.alias("_part")).join(erased, keys, "left_semi")
    covered = [parts[row._part] for row in hit.select("_part").distinct().collect()]  # a row for each part at most
    if covered:
        table.commit(table.write(table.read(covered).join(erased, keys, "left_anti")), covered)
    table.sweep()

"""A Parquet table kept current by key, rewriting only the buckets a change touches.

Rows lie in buckets by a hash of the key.  A merge writes the new content of the
touched buckets to a new folder and then replaces one small file that names the
folder of every bucket.  Readers see the table before the merge or after it, and a
merge that stops half-way changes nothing.  Merges are idempotent, and a commit
marker per batch id lets a restarted job skip batches it already merged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.session import replace_file

BUCKET = "_bucket"


class KeyedTable:
    """``buckets`` counts for a new table; one that exists keeps the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self._jvm = spark._jvm
        # Bucket folders that this object wrote, and those among them that its last merge replaced.
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def exists(self) -> bool:
        """True once a merge is complete."""
        return self._exists(f"{self.path}/current")

    def _current(self) -> dict:
        """Number of buckets, schema, and the folder of each bucket that has rows."""
        return json.loads(self.spark.read.text(f"{self.path}/current").first()[0])

    def _rows(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """Current rows."""
        current = self._current()
        return self._rows(list(current["folders"].values()), StructType.fromJson(current["schema"]))

    def committed(self, batch_id: int) -> bool:
        return self._exists(f"{self.path}__commits/{int(batch_id)}")

    def last_committed(self) -> int | None:
        p, fs = self._fs_path(f"{self.path}__commits")
        if not fs.exists(p):
            return None
        ids = [int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit()]
        return max(ids) if ids else None

    def mark(self, batch_id: int) -> None:
        p, fs = self._fs_path(f"{self.path}__commits/{int(batch_id)}")
        fs.create(p, True).close()

    def merge(self, changes: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Upsert ``changes`` (full rows) and delete ``deleted_keys`` (key columns only; a key in both is kept)."""
        current = self._current() if self.exists() else {"buckets": self.buckets, "schema": changes.schema.jsonValue(),
                                                         "folders": {}}
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(current["buckets"])).cast("int")
        keys = changes.select(*self.keys)
        if deleted_keys is not None:
            keys = keys.unionByName(deleted_keys.select(*self.keys))
        touched = {str(row[0]) for row in keys.select(bucket).distinct().collect()}
        old = {name: folder for name, folder in current["folders"].items() if name in touched}
        rows = changes
        if old:
            schema = StructType.fromJson(current["schema"])
            rows = self._rows(list(old.values()), schema).join(keys, self.keys, "left_anti").unionByName(changes)
        folder = f"merge-{uuid.uuid4().hex}"
        # Small buckets become one file each; large ones are split over tasks.
        rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        p, fs = self._fs_path(f"{self.path}/{folder}")
        names = [status.getPath().getName() for status in fs.listStatus(p)]
        new = {name.split("=")[1]: f"{folder}/{name}" for name in names if name.startswith(f"{BUCKET}=")}
        kept = {name: at for name, at in current["folders"].items() if name not in touched}
        replace_file(self.spark, f"{self.path}/current", json.dumps({**current, "folders": {**kept, **new}}))
        self._forget(old.values(), new.values())

    def _forget(self, old: Sequence[str], new: Sequence[str]) -> None:
        """Delete what this object wrote and replaced one merge ago; readers may still be at the last one's."""
        for folder in self._replaced:
            p, fs = self._fs_path(f"{self.path}/{folder}")
            fs.delete(p, True)
        self._replaced = [folder for folder in old if folder in self._written]
        self._written = (self._written | set(new)) - set(self._replaced)

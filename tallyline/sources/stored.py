"""Small durable state and tables that are updated in place, on any storage Spark can reach.

Both keep two places for everything and write to the one that is not in use.  A change becomes
visible with the last, small write; a run that stops before it leaves the old content, and the
number of files stays the same however often something is written.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StateFile:
    """A small JSON value, replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _place(self, n: int):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}.json")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _read(self, n: int) -> tuple[int, object]:
        """Version and value in one place; version 0 if nothing whole is there."""
        files, path = self._place(n)
        if not files.exists(path):
            return 0, None
        stream = files.open(path)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        checksum, _, body = text.partition("\n")
        if checksum != str(zlib.crc32(body.encode())):
            return 0, None
        return tuple(json.loads(body))

    def read(self, default=None):
        version, value = max((self._read(0), self._read(1)), key=lambda found: found[0])
        return value if version else default

    def write(self, value) -> None:
        version = max(self._read(0)[0], self._read(1)[0]) + 1
        body = json.dumps([version, value])
        files, path = self._place(version % 2)
        stream = files.create(path, True)
        stream.write(bytearray(f"{zlib.crc32(body.encode())}\n{body}".encode()))
        stream.close()


SHARES = 8  # of each part, so that more tasks than parts can work


def gather(rows: DataFrame, part: str, key: str) -> DataFrame:
    """Bring the rows of each part together in a few tasks, those with equal ``key`` in one.

    A grouping by ``part``, ``share`` (added here) and ``key`` then needs no further shuffle.
    """
    return rows.withColumn("share", F.pmod(F.xxhash64(key), F.lit(SHARES))).repartition(part, "share")


class PartTable:
    """A table stored in parts, which are replaced one by one.

    ``schema`` holds the rows' columns and ``part`` names one more, of type long, that says which part a row
    belongs to.  The list of parts passes through the driver, so keep it short: days or buckets.
    Files are sorted by ``order``, so that a filter on its first column skips most of their content.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, part: str = "part", order: tuple[str, ...] = ()):
        self.spark, self.folder, self.part, self.order = spark, folder.rstrip("/"), part, order
        self.schema = T.StructType([*schema.fields, T.StructField("filler", T.BooleanType()), T.StructField("slot", T.LongType()), T.StructField(part, T.LongType())])
        self.state = StateFile(spark, f"{self.folder}/state")

    def slots(self) -> dict[str, int]:
        """Where each part lies; parts without rows are left out."""
        return self.state.read({"slots": {}})["slots"]

    def note(self):
        """What the writer stored with the last replacement."""
        return self.state.read({"note": None})["note"]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """Current rows of the given parts, or of all.  Only their files are read."""
        slots = {p: s for p, s in self.slots().items() if parts is None or int(p) in parts}
        if not slots:
            return self.spark.createDataFrame([], self.schema).drop("slot", "filler")
        chosen = F.lit(False)
        for slot in (0, 1):
            chosen = chosen | (F.col("slot") == slot) & F.col(self.part).isin([int(p) for p, s in slots.items() if s == slot])
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows").where(chosen & ~F.col("filler")).drop("slot", "filler")

    def replace(self, rows: DataFrame, parts: list[int], note=None, gathered: bool = False) -> None:
        """Let ``rows`` be the whole new content of ``parts``; all other parts stay as they are.

        Each part also gets a filler row: a part left without rows must still replace the old files in its place.
        ``gathered`` rows (see ``gather``) are written without another shuffle.
        """
        slots = self.slots()
        second = [p for p in parts if slots.get(str(p)) == 0]
        if parts:
            fillers = self.spark.createDataFrame([(p, True) for p in parts], f"{self.part} long, filler boolean").coalesce(1)
            rows = rows.withColumn("filler", F.lit(False)).unionByName(fillers, allowMissingColumns=True) \
                .withColumn("slot", F.col(self.part).isin(second).cast("long"))
            (rows if gathered else rows.hint("rebalance", self.part)).sortWithinPartitions("slot", self.part, *self.order) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd") \
                .partitionBy("slot", self.part).parquet(f"{self.folder}/rows")
        self.state.write({"slots": slots | {str(p): int(p in second) for p in parts}, "note": note})

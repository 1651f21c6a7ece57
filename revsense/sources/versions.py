"""Tables that are published together, as whole versions.

A version is a new folder. Once all of its tables are written, a small file
is switched to it in one step. Readers follow that file, so they see the
previous version or the new one, never a missing or half-written table, nor
tables of two versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

POINTER = "current"


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """What the pointer file of a folder says; None before the first switch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{POINTER}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.text(f"{folder}/{POINTER}").first()[0]


def switch_pointer(spark: SparkSession, folder: str, text: str) -> None:
    """Replace the pointer file of a folder in one step, by renaming a finished file over it."""
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    target = fs.Path(f"{folder}/{POINTER}")
    store = target.getFileSystem(conf)
    target = store.makeQualified(target)
    draft = fs.Path(target.getParent(), f".{POINTER}-{uuid.uuid4().hex}")
    out = store.create(draft)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    overwrite[0] = getattr(fs, "Options$Rename").OVERWRITE
    fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, overwrite)


class VersionedTables:
    """Publishes and reads the tables of one folder.

    One job at a time may publish to a folder. A publisher removes versions
    that it wrote itself once ``keep`` newer ones exist, so a reader has that
    many publications to finish; versions of earlier runs are left to the
    storage's own retention.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 10):
        self.spark, self.folder, self.keep = spark, folder.rstrip("/"), keep
        self.written: list[str] = []

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Write all tables to a new version and switch readers to it; returns the version's folder."""
        version = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(f"{self.folder}/versions/{version}/{name}")
        switch_pointer(self.spark, self.folder, version)
        self.written.append(version)
        while len(self.written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions/{self.written.pop(0)}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return f"{self.folder}/versions/{version}"

    def read(self, *names: str) -> list[DataFrame]:
        """The named tables of the current version, all of the same one."""
        version = read_pointer(self.spark, self.folder)
        if version is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        return [self.spark.read.parquet(f"{self.folder}/versions/{version}/{name}") for name in names]

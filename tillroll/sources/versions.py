"""Tables that are replaced together, by switching to a new version.

New tables are first written to a folder of their own.  Then a small catalogue is added that
names the folder of every table; the catalogue with the highest number counts.  It
appears by a single rename, so readers find either all old tables or all new ones, and
a job that stops before leaves the old ones in place.  Old versions stay for readers that
still use them; ``unused_versions`` lists what the owner of the folder may remove.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

CATALOGUES = "_catalogues"

# A file of a table holds at most so many rows. Spark can hardly split a compact file, so
# few large ones would leave cores idle while the last tasks read theirs.
ROWS_PER_FILE = 2_000_000


def _files(spark: SparkSession, path: str):
    """The path's own file system, which may be any that Spark reads, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _files(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    names = [n for n in _names(spark, f"{folder}/{CATALOGUES}") if n.endswith(".json") and not n.startswith("_")]
    if not names:
        return 0, {}
    text = spark.read.text(f"{folder}/{CATALOGUES}/{names[-1]}", wholetext=True).first().value
    return int(names[-1].removesuffix(".json")), json.loads(text)


def new_version(folder: str) -> str:
    """A folder for tables that aren't published yet."""
    return f"{folder}/version-{uuid.uuid4().hex}"


def switch(spark: SparkSession, folder: str, version: str, names: list[str]) -> None:
    """From now on readers of ``folder`` get these tables from ``version``; other tables stay as they are.

    If another job switched at the same time, this one fails and changes nothing.
    """
    number, tables = _latest(spark, folder)
    tables |= {name: version.rsplit("/", 1)[-1] for name in names}
    target = f"{folder}/{CATALOGUES}/{number + 1:010d}.json"
    fs, draft = _files(spark, f"{folder}/{CATALOGUES}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(tables, sort_keys=True).encode())
    out.close()
    _, path = _files(spark, target)
    if fs.exists(path) or not fs.rename(draft, path):
        raise RuntimeError(f"another job published to {folder} at the same time")


def write_table(df: DataFrame, path: str) -> None:
    """Write a table to a new folder, in files that later reads can share out evenly."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write and publish one table; returns a scan of it."""
    version = new_version(folder)
    write_table(df, f"{version}/{name}")
    switch(df.sparkSession, folder, version, [name])
    return df.sparkSession.read.parquet(f"{version}/{name}")


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current version of a table."""
    tables = _latest(spark, folder)[1]
    if name not in tables:
        raise ValueError(f"{name} was never published in {folder}")
    return spark.read.parquet(f"{folder}/{tables[name]}/{name}")


def unused_versions(spark: SparkSession, folder: str) -> list[str]:
    """Folders of versions that no current table comes from."""
    used = set(_latest(spark, folder)[1].values())
    return [f"{folder}/{n}" for n in _names(spark, folder) if n.startswith("version-") and n not in used]

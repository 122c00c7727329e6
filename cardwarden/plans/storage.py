"""File-system helpers over Hadoop's FileSystem API, so the same code runs on local disk,
HDFS or an object store, plus the job's shared working folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    statuses = _fs(spark, pattern).globStatus(_path(spark, pattern))
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) from the driver."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; of two writers one fails."""
    out = _fs(spark, path).create(_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


@dataclass(frozen=True)
class StoredFile:
    """A file as its folder lists it; ``modified`` counts milliseconds."""

    path: str
    name: str
    length: int
    modified: int


def files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """The files, not folders, that match ``pattern``."""
    found = _fs(spark, pattern).globStatus(_path(spark, pattern)) or []
    return [StoredFile(str(s.getPath().toString()), str(s.getPath().getName()), int(s.getLen()),
                       int(s.getModificationTime())) for s in found if s.isFile()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, making the folders above its new place."""
    fs, to = _fs(spark, source), _path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_path(spark, source), to):
        raise OSError(f"could not move {source} to {target}")


def delete_folder(spark: SparkSession, path: str) -> None:
    _fs(spark, path).delete(_path(spark, path), True)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh temporary folder is
    created and registered; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cardwarden-")
    sc.setCheckpointDir(root)
    return root


def new_attempt_id() -> str:
    """Unique and sortable by start time."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared working folder for one job run."""
    return f"{work_root(spark)}/cardwarden-scratch/{purpose}-{new_attempt_id()}"


def signature(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of ``paths``: changes when any input changes."""
    parts = []
    for p in paths:
        fs = _fs(spark, p)
        jp = _path(spark, p)
        if not fs.exists(jp):
            parts.append(f"{p}:missing")
            continue
        st = fs.getFileStatus(jp)
        size = fs.getContentSummary(jp).getLength()
        parts.append(f"{p}:{size}:{st.getModificationTime()}")
    return "|".join(parts)

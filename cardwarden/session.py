"""Session settings the library expects, and a local session for tests and the CLI."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from types import ModuleType

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less times are read and written as they are, and
# AQE re-plans joins and shuffle partition counts from runtime sizes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardwarden") -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType) -> None:
    """Make a pure-Python package importable in the session's Python workers.

    The package is zipped in memory, written to the shared working folder and added
    with ``addPyFile``, as ``--py-files`` would; done once per session and package.
    """
    from cardwarden.plans import storage

    root = Path(package.__file__).resolve().parent
    key = (id(spark.sparkContext), str(root))
    if key in _SHIPPED:
        return
    top = root.parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for p in sorted(root.rglob("*.py")):
            zf.write(p, p.relative_to(top).as_posix())
    path = f"{storage.scratch_folder(spark, 'pyfiles')}/{package.__name__.replace('.', '_')}.zip"
    storage.write_bytes(spark, path, buf.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)

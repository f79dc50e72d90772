"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Tables that jobs write, streaming checkpoints and ``DataFrame.checkpoint()``
files all go below that folder, so every executor can reach them and they
survive the loss of any one machine. A machine-local folder is only ever
chosen for a local-mode session that names no folder (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = "claimgraph"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; also arms ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = _local_root(sc.applicationId)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(join(root, _PACKAGE_DIR, "rdd-checkpoints"))
    return root


@cache
def _local_root(application: str) -> str:
    """One temporary folder for each local session."""
    return tempfile.mkdtemp(prefix="claimgraph-")


def join(*parts: str) -> str:
    """Join path parts with '/', keeping a URI scheme intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = f"{out}/{p.strip('/')}"
    return out


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared root, e.g. for a named table."""
    return join(shared_root(spark), _PACKAGE_DIR, *parts)


#: Folders that this process made up names for and may remove again.
_OWN_DIRS: set[str] = set()


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder below the shared root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = work_dir(spark, *parts, f"{stamp}-{uuid.uuid4().hex[:12]}")
    _OWN_DIRS.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made by :func:`fresh_dir`; any other path is left alone."""
    if path not in _OWN_DIRS:
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _OWN_DIRS.remove(path)
    return True


def local_path(path: str) -> str:
    """A local filesystem path from a ``file:`` URI; other paths pass unchanged."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative plan with a reliable checkpoint.

    The data is written to the shared checkpoint folder, so a lost executor
    does not force the whole loop to be recomputed.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Steps that run Python on executors (``mapInPandas``, ``applyInPandas``) need
    the package there. A cluster job normally ships it with ``--py-files``; when
    that was not done, it is zipped once per application into the shared folder
    and added with ``addPyFile``.
    """
    import importlib.util
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if sc.master.startswith("local") and importlib.util.find_spec(_PACKAGE_DIR) is not None:
        here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        if os.path.abspath(os.getcwd()) == here:
            _SHIPPED.add(app)
            return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(folder, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = join(fresh_dir(spark, "py-files"), f"{_PACKAGE_DIR}.zip")
    write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` through the session's Hadoop filesystem.

    The path may be on any filesystem the cluster is configured for (HDFS,
    object stores or a local folder), the same as the tables jobs write.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()

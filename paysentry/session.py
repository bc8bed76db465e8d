"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts, adaptive execution
# with skew splitting so a hot vendor never pins one task.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "paysentry", extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode every task runs in the driver JVM, so size it to the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in DEFAULT_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    and fixed for the application. Only a local-mode session with neither
    set gets a fresh private folder; a cluster session without one is an
    error, because a machine-local path is not visible to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="paysentry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    _ROOTS[app] = root.rstrip("/")
    return _ROOTS[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared work root for tables written by jobs."""
    return "/".join([checkpoint_root(spark), "paysentry", *[p.strip("/") for p in parts]])


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return work_dir(spark, kind, uuid.uuid4().hex)


def dataset_tag(path: str) -> str:
    """A short stable tag for a tables folder, used to key saved models."""
    import hashlib

    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``paysentry`` importable on executors for Python functions.

    An installed package is already importable everywhere; a source checkout
    is zipped once per application and shipped with ``addPyFile``.
    """
    import zipfile

    import paysentry

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(paysentry.__file__))
    if "site-packages" not in pkg_dir and "dist-packages" not in pkg_dir:
        out = os.path.join(tempfile.mkdtemp(prefix="paysentry-pyfiles-"), "paysentry.zip")
        root = os.path.dirname(pkg_dir)
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(base, f)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(out)
    _SHIPPED.add(app)

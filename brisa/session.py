"""Session helpers: the shared work folder used for checkpoints and job tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    On a cluster this must be shared storage, so it is read from the session.
    Only a local-mode session without the setting gets a fresh temporary folder,
    which is then registered as the checkpoint directory as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="brisa-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of a module to Python workers by value.

    Pandas functions run in executor Python processes; pickling their module
    by value means the executors do not need this package installed (it can
    still be shipped with ``--py-files`` instead)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

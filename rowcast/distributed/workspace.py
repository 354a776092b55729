"""The shared folder for intermediate results, which the cluster names in `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlparse(configured_dir).path not in current_dir
        ):
            checkpoint_dir = configured_dir or _create_local_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _create_local_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rowcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's files."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()

"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories created so far by the computation in the innermost `materialize_and_clean_up` call.
_intermediate_folders: ContextVar[list[Folder]] = ContextVar("interim")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors and return its path. It is deleted on application exit."""
    folder = Folder(spark, f"{_get_scratch_root(spark)}/wattloom-{uuid.uuid4().hex}")
    folder.make_temporary()
    _intermediate_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size
    statistics for deciding whether the result can be broadcast.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute``, then delete the intermediate scratch directories it created."""
    output_dir = create_scratch_folder(spark)
    created_folders = []
    token = _intermediate_folders.set(created_folders)
    try:
        return _write_and_reload(compute(), output_dir)
    finally:
        _intermediate_folders.reset(token)
        for folder in created_folders:
            folder.release()


def _write_and_reload(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.parquet(f"{output_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()

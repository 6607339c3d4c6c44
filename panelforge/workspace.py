"""Where jobs put the zones they write when the caller gives no path.

Zones live in the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session).  Each run takes a fresh sub-folder so concurrent runs
never share files.  Only on a local master with no such setting does the
library create a temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Where ``stored`` put each table that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; jobs need a shared folder for their zones"
            )
        root = tempfile.mkdtemp(prefix="panelforge-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str, name: str = "") -> DataFrame:
    """``df`` written to a new folder below the checkpoint root, or to ``name`` in it, and read back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    Spark plans what follows with the table's measured size.
    """
    path = f"{run_folder(df.sparkSession, job)}/{name}".rstrip("/")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned; nothing may read it any more.

    Tables that come from elsewhere are left alone.
    """
    path = _folders.pop(table, None)
    if path:
        sc = table.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

"""Table access by name under a root folder, in any Spark source format.

A table ``name`` lives at ``<root>/<name>.<format>``.  The format and reader
options pass straight through to ``spark.read``, so a user with another
connector (ORC, JSON, a catalog-backed format) can point the jobs at it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flocklens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Full scan of one table; Catalyst prunes columns and pushes filters."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "parquet" and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.load(table_path(root, name, fmt))


def read_collection(
    spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options
) -> DataFrame:
    """Full scan of a stored collection at ``path`` in any Spark source format."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever storage it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def stream_source_path(path: str) -> str:
    """Path a file stream source can watch.

    A file stream needs a folder or a glob.  A landed folder is used as is;
    a single landed file is addressed by a glob that matches only that file.
    """
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    if "." in last and not any(c in last for c in "*?[{"):
        return f"{head}/[{last[0]}]{last[1:]}"
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Iterative jobs cut their lineage there and streaming jobs keep their
    state there, so it must be on storage every executor can reach.  It is
    read from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``);
    only when neither is set does the session get one under its warehouse
    folder, which a cluster keeps on shared storage too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/flocklens-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/flocklens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes inside have their shuffle files deleted as soon as they are done.

    By default Spark keeps them until the driver happens to collect its garbage,
    so a job of many steps would fill the disks with what no step reads again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def expect_long_rows(spark: SparkSession) -> None:
    """Has Parquet writers of this session check their buffers every ten rows, unless the user has set this.

    By default they look after up to 10,000 rows, which is many GB where each
    row holds the followers of a much-followed account.
    """
    for setting in ("parquet.page.size.row.check.min", "parquet.page.size.row.check.max"):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, "10")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    It cuts the lineage, so a lost executor costs a re-read.  A join whose other
    side is shuffled too can then split hot keys at run time, which Spark does
    not do where a side comes straight from an aggregation on the join key.
    """
    path = work_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`stored`, with the rows divided by ``key`` into as many buckets as there are shuffle partitions.

    Two such tables are joined on their keys without moving a row.  The catalog
    knows the table only while it is opened.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    table = f"flocklens_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(spark):
        df.write.bucketBy(buckets, key).format("parquet").option("path", path).saveAsTable(table)
    opened = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return opened

"""Side effects on the workers: hand rows to an outside system per partition.

``deliver_partitions`` is the pattern for "send rows elsewhere": each task
streams its partition's Arrow batches into one Parquet file named by the
partition number,
first to a temporary name and then renamed, so a retried or speculative
task replaces its own file instead of adding a second copy.  The target is
any filesystem pyarrow can open (local, HDFS, S3, ...).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def deliver_partitions(df: DataFrame, target: str) -> tuple[str, int]:
    """Write each partition of ``df`` as part-<partition>.parquet in a new folder under ``target``.

    Rows travel as Arrow batches, never one Python object per row.  Returns
    the folder of this delivery, which exists even without rows, and the
    number of rows delivered (summed from one small row per partition).  An
    earlier delivery to the same target is left as it is.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    target = f"{target.rstrip('/')}/delivery-{uuid.uuid4().hex}"
    filesystem, base = pafs.FileSystem.from_uri(target)
    filesystem.create_dir(base, recursive=True)

    def send(batches):
        ctx = TaskContext.get()
        filesystem, base = pafs.FileSystem.from_uri(target)
        tmp = f"{base}/.tmp-{uuid.uuid4().hex}"
        writer = None
        rows = 0
        for batch in batches:
            if writer is None:
                writer = pq.ParquetWriter(tmp, batch.schema, filesystem=filesystem)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            filesystem.move(tmp, f"{base}/part-{ctx.partitionId():05d}.parquet")
        yield pa.RecordBatch.from_pydict({"rows": [rows]}, schema=pa.schema([("rows", pa.int64())]))

    total = df.mapInArrow(send, "rows long").agg(F.sum("rows").alias("rows")).collect()[0]["rows"]
    return target, int(total or 0)

"""Join helpers.

A broadcast join avoids shuffling the large side, but broadcasting a side
whose size grows with the data ends in driver and executor memory errors.
``checked_broadcast`` therefore counts the candidate side first and hints a
broadcast only below a row bound; above it the plan stays a shuffle join,
where adaptive execution still re-plans from runtime sizes and splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast.  Dimension rows here are a
# few dozen bytes, so this keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


# Row counts already taken in this session, by application, plan and the state
# of the files that it reads, so a dimension used by several jobs is counted once.
_COUNTED: dict[tuple, int] = {}
# Tables of more files are counted each time.
MAX_FILES = 200


def _files_read(df: DataFrame) -> tuple | None:
    """Path, size and modification time of every file behind ``df``; None if it has none, or too many to look at."""
    paths = df.inputFiles()
    if not 0 < len(paths) <= MAX_FILES:
        return None
    context = df.sparkSession.sparkContext
    hadoop = [context._jvm.org.apache.hadoop.fs.Path(p) for p in sorted(paths)]
    store = hadoop[0].getFileSystem(context._jsc.hadoopConfiguration())
    return tuple((p.toString(), s.getLen(), s.getModificationTime()) for p in hadoop for s in [store.getFileStatus(p)])


def bounded_count(df: DataFrame) -> int:
    """Exact row count of ``df``, remembered for as long as its files stay as they are."""
    files = _files_read(df)
    if files is None:
        return df.count()
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), files)
    if key not in _COUNTED:
        _COUNTED[key] = df.count()
    return _COUNTED[key]


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    if bounded_count(df) <= max_rows:
        return F.broadcast(df)
    return df

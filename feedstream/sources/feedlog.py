"""``feedlog``: a streaming format that serves a landed log with row-level offsets.

    spark.dataSource.register(FeedLogDataSource)
    spark.readStream.format("feedlog").option("path", log).option("startingOffset", -1).load()

Offsets are ``seq`` values. Each micro-batch delivers the rows with
``start < seq <= end``; consecutive micro-batches tile the log. The latest
offset comes from the Parquet footers of the landed segments (row-group
statistics, or the seq column where a writer left them out), never from a counter in memory, so a restarted query continues
after the last end committed in its checkpoint. Partitions are seq sub-ranges,
at least ``numPartitions`` and more when the footers' row counts say a range
would exceed ``rowsPerPartition``; executors read only the row groups that
overlap their range, as Arrow batches, and drop re-landed copies of a seq
inside it. Lines are not decoded here.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

ENVELOPE_DDL = "seq bigint, received_ms bigint, line string"
DEFAULT_PARTITIONS = 8
FOOTER_READERS = 32
# Rows one partition should hold at most (estimated from footers); more rows mean more partitions.
DEFAULT_ROWS_PER_PARTITION = 1 << 20


def _filesystem(path: str):
    """The pyarrow file system serving ``path`` (local folders, HDFS or object-store URIs) and its inner path."""
    import pyarrow.fs as pafs
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def _segments(path: str) -> list[str]:
    import pyarrow.fs as pafs
    fs, root = _filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [root]
    if info.type != pafs.FileType.Directory:
        return []
    found = []
    for entry in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        relative = entry.path[len(root):].strip("/")
        hidden = any(part.startswith((".", "_")) for part in relative.split("/"))
        if entry.is_file and entry.path.endswith(".parquet") and not hidden:
            found.append(entry.path)
    return sorted(found)


def _seq_bounds(path: str, file: str) -> tuple[int, int, int] | None:
    """Smallest and largest seq of a segment and its rows; None for a segment without any seq."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    fs, _ = _filesystem(path)
    ends = []
    with fs.open_input_file(file) as handle:
        segment = pq.ParquetFile(handle)
        meta = segment.metadata
        col = meta.schema.to_arrow_schema().get_field_index("seq")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            if stats is not None and stats.has_min_max:
                ends += [stats.min, stats.max]
            else:
                ends += pc.min_max(segment.read_row_group(g, columns=["seq"]).column("seq")).as_py().values()
    ends = [int(end) for end in ends if end is not None]
    return (min(ends), max(ends), meta.num_rows) if ends else None


class SeqRange(InputPartition):
    """Rows with lo < seq <= hi, to be read from the listed segments."""

    def __init__(self, base: str, files: list[str], lo: int, hi: int):
        super().__init__(None)
        self.base = base
        self.files = files
        self.lo = lo
        self.hi = hi


def _read_range(part: SeqRange):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq
    fs, _ = _filesystem(part.base)
    tables = [pq.read_table(f, columns=["seq", "received_ms", "line"], filesystem=fs,
                            filters=[("seq", ">", part.lo), ("seq", "<=", part.hi)]) for f in part.files]
    tables = [t for t in tables if t.num_rows]
    if not tables:
        return
    table = pa.concat_tables(tables).combine_chunks()
    seq = table.column("seq").to_numpy()
    _, first = np.unique(seq, return_index=True)
    table = table.take(pa.array(np.sort(first)))
    yield from table.to_batches(max_chunksize=65536)


def _estimated_rows(segments: dict[str, tuple[int, int, int]], lo: int, hi: int) -> int:
    """Rows of the segments inside (lo, hi], assuming each spreads evenly over its seq range."""
    total = 0.0
    for a, b, rows in segments.values():
        overlap = min(b, hi) - max(a - 1, lo)
        if overlap > 0:
            total += rows * overlap / max(1, b - a + 1)
    return int(total) + 1


def _plan(base: str, segments: dict[str, tuple[int, int, int]], lo: int, hi: int, n: int,
          rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> list[SeqRange]:
    """Cut (lo, hi] into at least ``n`` seq sub-ranges, more when they would exceed ``rows_per_partition``."""
    if hi <= lo or not segments:
        return []
    # Cut only the part of the range that landed segments cover.
    lo = max(lo, min(a for a, _b, _rows in segments.values()) - 1)
    hi = min(hi, max(b for _a, b, _rows in segments.values()))
    if hi <= lo:
        return []
    n = max(n, -(-_estimated_rows(segments, lo, hi) // rows_per_partition))
    width = max(1, -(-(hi - lo) // n))
    parts = []
    start = lo
    while start < hi:
        end = min(hi, start + width)
        files = [f for f, (a, b, _rows) in segments.items() if b > start and a <= end]
        if files:
            parts.append(SeqRange(base, files, start, end))
        start = end
    return parts


class FeedLogStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        opts = {k.lower(): v for k, v in options.items()}
        if "path" not in opts:
            raise ValueError("the feedlog format needs a path option")
        self.path = opts["path"]
        self.starting = int(opts.get("startingoffset", -1))
        self.partitions_wanted = int(opts.get("numpartitions", DEFAULT_PARTITIONS))
        if self.partitions_wanted < 1:
            raise ValueError("numPartitions must be at least 1")
        self.rows_per_partition = int(opts.get("rowsperpartition", DEFAULT_ROWS_PER_PARTITION))
        self._bounds: dict[str, tuple[int, int, int]] = {}

    def _refresh(self) -> dict[str, tuple[int, int, int]]:
        new = [f for f in _segments(self.path) if f not in self._bounds]
        if new:
            with ThreadPoolExecutor(FOOTER_READERS) as pool:
                found = pool.map(lambda f: _seq_bounds(self.path, f), new)
                self._bounds |= {f: bounds for f, bounds in zip(new, found) if bounds is not None}
        return self._bounds

    def initialOffset(self) -> dict:
        return {"seq": self.starting}

    def latestOffset(self) -> dict:
        bounds = self._refresh()
        top = max((b for _, b, _rows in bounds.values()), default=self.starting)
        return {"seq": max(top, self.starting)}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["seq"]), int(end["seq"])
        if lo > hi:
            raise ValueError(f"offset range runs backwards: {lo} > {hi}")
        return _plan(self.path, self._refresh(), lo, hi, self.partitions_wanted, self.rows_per_partition)

    def read(self, partition: SeqRange):
        return _read_range(partition)

    def commit(self, end: dict) -> None:
        return None


class FeedLogBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.stream = FeedLogStreamReader(options)

    def partitions(self):
        latest = self.stream.latestOffset()
        return _plan(self.stream.path, self.stream._refresh(), self.stream.starting, int(latest["seq"]),
                     self.stream.partitions_wanted, self.stream.rows_per_partition)

    def read(self, partition: SeqRange):
        return _read_range(partition)


class FeedLogDataSource(DataSource):
    """Landed feed log with the envelope columns, readable as a batch or a stream."""

    @classmethod
    def name(cls) -> str:
        return "feedlog"

    def schema(self) -> str:
        return ENVELOPE_DDL

    def streamReader(self, schema):
        return FeedLogStreamReader(self.options)

    def reader(self, schema):
        return FeedLogBatchReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FeedLogDataSource)

"""Write pages to web archives (WARC) and read archives in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so the
reader validates the record chain first:

1. Each task lists the candidate offsets in its range with their successors, and applies pointer
   jumping until each pointer leaves the range.
2. Pointer jumping across ranges, in a logarithmic number of joins, finds the offsets reachable
   from the start of each file. These give the first real record in each range.
3. Each task reads from that offset. False candidates inside payloads are never reached.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.functions.lookup import Lookup
from spokeflow.llm.documents import split_for_lookup
from spokeflow.llm.texts import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    chunks,
    text_or_empty,
)
from spokeflow.llm.warc_records import (
    ArchiveReader,
    InvalidRecordError,
    record_to_row,
    format_record,
    resolve_chain_ends,
)
from spokeflow.session import checkpoint, checkpoint_with_metrics, checkpoint_to_parquet
from spokeflow.sources import file_tasks
from spokeflow.sources.storage import Location, escape_glob

cloudpickle.register_pickle_by_value(file_tasks)

RANGE_BYTES = 4 * 1024 * 1024
_RANGES_PER_TASK = 32
_ROW_BYTES = 2048

_RECORD = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


def _write_archive(
    folder: file_tasks.Folder, date: str, compress: bool, pages: Batches
) -> Batches:
    """Write a partition's pages to one file. A task retry overwrites the entire file."""
    records = (
        format_record(page, date, compress)
        for batch in pages
        for chunk in chunks(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    if first_record := next(records, None):
        name = f"part-{TaskContext.get().partitionId():06}.warc" + ".gz" * compress
        size, digest = folder.write(name, chain([first_record], records))
        yield pa.record_batch(
            {"file": [name], "size_bytes": [size], "sha256": [digest]}
        )


def write_archives(
    pages: DataFrame,
    folder: str | os.PathLike,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return each file's size and SHA-256.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is stored as a ``response``, and the others as ``revisit`` records referring to it.
    Null ids sort last, and duplicate rows produce duplicate records.

    Null HTML is written as empty, a null URL as ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Other columns are ignored, and empty input produces an empty
    folder. ``date`` defaults to now. Raises ``FileExistsError`` if the folder exists.
    """
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise FileExistsError(f"{location} exists already")
    limit_arrow_batch_size(pages.sparkSession)
    payload = text_or_empty(html_column).cast("binary")
    df = pages.select(id_column, F.col(url_column).cast("string"), payload)
    df = df.toDF("id", "url", "payload").withColumn("key", F.sha2("payload", 256))
    groups = df.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicate_groups = groups.agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    ).where("size > 1")
    canonical_ids = Lookup(duplicate_groups.drop("size"), "key")
    duplicates, unique = split_for_lookup(df, "key", canonical_ids, "key")
    with_canonical_id = canonical_ids.attach(duplicates, "key", first="id").unionByName(
        unique, allowMissingColumns=True
    )
    refers_to = F.when(
        ~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")
    )
    records = with_canonical_id.select(
        F.col("id").cast("string"), "url", "payload", refers_to.alias("refers_to")
    )

    output_folder = file_tasks.Folder(location.uri)
    output_folder.create()
    timestamp = f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_archive, output_folder, timestamp, compress)
    return checkpoint(
        records.mapInArrow(write, "file string, size_bytes bigint, sha256 string")
    )


def _iter_archive_ranges(
    batches: Batches, range_bytes: int
) -> Iterator[tuple[dict, ArchiveReader, int]]:
    """Yield each (file, size, offset) row with its open archive and the end of its byte range."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ArchiveReader(row["file"], row["size"]) as archive:
            yield row, archive, min(
                (row["offset"] // range_bytes + 1) * range_bytes, row["size"]
            )


def _find_pointers(range_bytes: int, starts: Batches) -> Batches:
    for row, archive, stop in _iter_archive_ranges(starts, range_bytes):
        offsets, successors = archive.candidates(row["offset"], stop)
        file_columns = {
            name: pa.repeat(row[name], len(offsets)) for name in ("file", "size")
        }
        targets = resolve_chain_ends(offsets, successors)
        yield pa.record_batch(file_columns | {"offset": offsets, "target": targets})


def _read_records(range_bytes: int, entry_points: Batches) -> Iterator[dict]:
    for row, archive, stop in _iter_archive_ranges(entry_points, range_bytes):
        try:
            for offset, fields, block in archive.records(row["offset"], stop):
                yield {"file": row["file"], "offset": offset} | record_to_row(
                    fields, block
                )
        except InvalidRecordError as error:
            reason, offset = error.args
            yield {"file": row["file"], "offset": offset, "error": reason}


def _batch_records(records: Iterable[dict]) -> Batches:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record.get("payload", b"")) + _ROW_BYTES
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_hops: int
) -> DataFrame:
    """Return the (file, size, offset) rows reachable from ``starts`` within ``max_hops`` hops.

    Each iteration follows ``pointers`` from every offset reached so far, then doubles their stride.
    """
    join_keys = starts.columns

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("file", "size", F.col("target").alias("offset"))

    # Prune early: nearly all candidates are interior to a range, so no pointer targets them.
    pointers = pointers.join(
        select_targets(pointers).union(starts).distinct(), join_keys, "left_semi"
    )
    reachable = starts
    for _ in range(max_hops.bit_length()):
        pointers = checkpoint_to_parquet(pointers)
        reachable = checkpoint_to_parquet(
            reachable.union(
                select_targets(pointers.join(reachable, join_keys, "left_semi"))
            )
        )
        next_hops = pointers.toDF("file", "size", "target", "beyond")
        two_hop_paths = pointers.join(next_hops, ["file", "size", "target"])
        pointers = two_hop_paths.select(*join_keys, F.col("beyond").alias("target"))
    return reachable


def read_archives(
    spark: SparkSession, path: str | os.PathLike, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at or below ``path``, one row per record.

    Each row has ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``page_id``,
    ``url``, all header ``fields``, the stored ``payload`` and its base32 SHA-1
    (``payload_digest``). The records of a corrupt or truncated file end with a row that has only
    ``file``, ``offset`` and ``error``. Empty files produce no rows.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    listing = spark.read.load(escape_glob(path), "binaryFile", **options).where(
        "length > 0"
    )
    ranges_per_file = F.ceil(F.col("size") / range_bytes)
    files, metrics = checkpoint_with_metrics(
        listing.select("_metadata.file_path", "length").toDF("file", "size"),
        all=F.sum(ranges_per_file),
        most=F.max(ranges_per_file),
    )
    num_ranges = metrics["all"] or 1
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_ranges / _RANGES_PER_TASK), min(num_ranges, 2 * parallelism)
    )
    offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    starts = files.withColumn("offset", F.explode(offsets))
    pointers = starts.repartition(num_partitions).mapInArrow(
        partial(_find_pointers, range_bytes), f"{starts.schema.toDDL()}, target bigint"
    )
    in_bounds_pointers = checkpoint_to_parquet(
        pointers.where(F.col("target") < F.col("size"))
    )
    reachable = _find_reachable_offsets(
        starts.where("offset = 0"), in_bounds_pointers, (metrics["most"] or 1) - 1
    )
    # A chain that breaks within a range yields a second offset in that range, so keep the first.
    by_range = reachable.groupBy("file", "size", F.floor(F.col("offset") / range_bytes))
    entry_points = by_range.agg(F.min("offset").alias("offset")).select(*starts.columns)
    return entry_points.repartition(num_partitions).mapInArrow(
        lambda batches: _batch_records(_read_records(range_bytes, batches)),
        from_arrow_schema(_RECORD),
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from :func:`read_archives` with their payload metadata.

    Each row has ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    (the original's ``page_id``), ``url``, ``file`` and ``offset``. A revisit inherits the size and
    digest computed for its response; both are null if that response is not in ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    with_size = records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    pages = with_size.where(is_revisit | (F.col("record_type") == "response"))
    pages = checkpoint_to_parquet(pages.drop("payload", "fields"))
    responses = pages.where(~is_revisit)
    revisits = pages.where(is_revisit)
    payload_columns = ["payload_bytes", "payload_digest"]
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = responses.select(
        "record_id", "page_id", *payload_columns
    ).dropDuplicates(["record_id"])
    resolved = Lookup(originals.join(referenced_ids, "record_id"), "record_id").attach(
        revisits.drop(*payload_columns),
        "refers_to",
        original="page_id",
        **dict(zip(payload_columns, payload_columns)),
    )
    all_pages = responses.unionByName(resolved, allowMissingColumns=True)
    original_id = F.col("original").alias("refers_to")
    return all_pages.select(
        "page_id", *payload_columns, "record_type", original_id, "url", "file", "offset"
    )

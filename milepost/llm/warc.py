"""Write web pages as WARC 1.1 archives, and read archives in parallel by byte range.

Each record is a separate gzip member, as is standard for `.warc.gz`. This makes the files
splittable: a task can start reading in the middle of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.arguments import require_integer
from milepost.llm.batches import iter_chunks
from milepost.llm.skew import aggregate_by_key
from milepost.llm.warc_format import EMPTY_MEMBER, encode_record, records_in_range
from milepost.sources.folders import Folder

RECORD_COLUMNS = (
    "file STRING, offset BIGINT, record_type STRING, record_id STRING, refers_to STRING, "
    "url STRING, date STRING, page_id BIGINT, payload_bytes BIGINT, payload_digest STRING"
)
# A read task flushes its buffer to Spark once it reaches this many bytes or records.
_BATCH_BYTES = 2**22
_BATCH_RECORDS = 4096


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last) becomes a
    `response`, and the rest, including its duplicate rows, become `revisit` records without a
    payload. `fetched_at` is the date of all records and defaults to now. The write is atomic.
    """
    require_integer("min_revisit_bytes", min_revisit_bytes, minimum=0)
    target = Folder(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{path} already exists")
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "payload"):
            members = (
                encode_record(date=date, **record) for record in chunk.to_pylist()
            )
            lines = [
                (m if m.endswith(b"\0") else m + EMPTY_MEMBER)[:-1] for m in members
            ]
            yield pa.record_batch([pa.array(lines, pa.binary())], names=["value"])

    # Spark's text writer provides task commits on any file system, but appends a separator to each
    # value. A gzip member under 16 MiB ends in a zero byte, so use that byte as the separator.
    members = _prepare_records(pages, min_revisit_bytes).mapInArrow(
        encode_batches, "value BINARY"
    )
    with target.draft() as staging:
        members.select(F.col("value").cast("string")).write.text(
            staging.path, "none", lineSep="\0"
        )
        for file in _files(pages.sparkSession, staging.path).inputFiles():
            name = unquote(file.rpartition("/")[2])
            (staging / name).move_to(staging / f"{name.removesuffix('.txt')}.warc.gz")
        staging.move_to(target)


def _prepare_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the arguments for `encode_record`, deduplicating payloads before any shuffle."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url").alias(
        "page"
    )
    captures = pages.select(
        page, payload.alias("payload"), F.sha2(payload, 256).alias("content")
    )
    is_small = F.length("payload") < min_revisit_bytes
    # `share` is the deduplication key. A small page only matches its own duplicate rows.
    dedup_key = F.struct("content", F.when(is_small, F.col("page")).alias("owner"))
    captures = captures.withColumn("share", dedup_key)

    deduped = captures.groupBy("share").agg(
        F.min("page").alias("page"),
        F.first("payload").alias("payload"),
        F.greatest(F.count_if(is_small), F.lit(1)).alias("n"),
    )
    copies = F.explode(F.sequence(F.lit(1), "n")).alias("copy")
    responses = deduped.select(
        "share", "page", "payload", F.sha1("payload").alias("sha1"), copies
    )

    visits = captures.where(~is_small).groupBy(
        "share", "page", F.sha1("payload").alias("sha1")
    )
    visits = visits.agg(F.count("*").alias("n"))
    originals = aggregate_by_key(visits, "share", F.min("page").alias("original"))
    revisits = (
        visits.join(originals, "share")
        .select("share", "page", "sha1", "original", copies)
        .where((F.col("page") != F.col("original")) | (F.col("copy") > 1))
    )

    def build_record_name(page_col: str, copy_number: Column | int) -> Column:
        return F.concat_ws(
            " ", "share.content", F.to_json(page_col), F.lit(copy_number)
        )

    return responses.unionByName(revisits, allowMissingColumns=True).select(
        build_record_name("page", F.col("copy")).alias("name"),
        F.when(F.isnull("payload"), build_record_name("original", 1)).alias(
            "original_name"
        ),
        "page.page_id",
        "page.url",
        "sha1",
        "payload",
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 2**25, payloads: bool = True
) -> DataFrame:
    """Read a `.warc.gz` file or directory into a DataFrame of `RECORD_COLUMNS` and `payload`.

    Files are divided into splits of `split_bytes`, and a task fully reads every record that starts
    in its split. The size and base32 SHA-1 are computed on the stored payload, excluding HTTP
    headers, so for a revisit they describe an empty payload. A corrupt record fails the job.
    If `payloads` is false, the `payload` column is omitted.

    Executors open the files through PyArrow, which supports local, HDFS, S3 and GCS paths.
    """
    require_integer("split_bytes", split_bytes, minimum=1)
    schema = StructType.fromDDL(
        RECORD_COLUMNS + (", payload BINARY" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_split(file: str, start: int) -> Iterator[pa.RecordBatch]:
        fs, file_path = FileSystem.from_uri(quote(file, safe="/:@"))
        buffer, buffered_bytes = [], 0
        with fs.open_input_file(file_path) as source:
            for record in records_in_range(source, start, start + split_bytes):
                buffer.append({"file": file, **record})
                buffered_bytes += record["payload_bytes"]
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from read_split(**split)
            except ValueError as error:
                raise ValueError(f"{split['file']}: {error}") from error

    files = _files(spark, path).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.select(F.col("path").alias("file"), starts.alias("start"))
    # Pack small splits and files together to limit the number of tasks.
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        total_bytes // max(split_bytes, 2**20) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartition(n_tasks).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and `original_page_id` from the response it refers to.

    They are null if the response is not in `records`. `records` is scanned more than once.
    """
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    originals = aggregate_by_key(
        non_revisits.withColumn("refers_to", F.col("record_id")),
        "refers_to",
        F.first("page_id").alias("original_page_id"),
        *(F.first(name).alias(name) for name in payload_cols),
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(originals, "refers_to", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(str(path)).select("path", "length")

"""Binary storage for a tokenized corpus, with streaming and random access for training runs.

A store is a directory with the shared zstandard ``dictionary``, the ``.tokens`` files described in
:mod:`shelfready.llm.token_files`, and a Parquet ``manifest`` that lists them in order. Each task
attempt writes uniquely named files, and only those in the manifest are read. Spark commits the
manifest last, so a lost executor or an aborted job never leaves a partially readable store.
"""

import math
import uuid
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfready.cluster import materialize, parallelism, session_defaults
from shelfready.llm import token_files
from shelfready.llm.arrays import to_list_array, lengths_to_offsets
from shelfready.llm.text_encoder import TextEncoder
from shelfready.llm.texts import BATCH_BYTES, split_text_batches, sanitize_text
from shelfready.operators.skew import with_running_totals
from shelfready.sources.files import Folder

# The dictionary is trained on the prefixes of a hash-based sample of documents. It helps most there:
# later content can back-reference the document itself. The sample does not affect the token ids.
DICTIONARY_BYTES = 110 << 10
DICTIONARY_SAMPLE_DOCS = 2000
DICTIONARY_SAMPLE_CHARS = 4000

TEXT_BYTES_PER_PART = 128 << 20
# Keep batches small: a task holds its sorted partition and several copies of the Python-bound batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * BATCH_BYTES}

_MANIFEST_SCHEMA = "part int, number int, file string, first_id long, last_id long, n_docs long, n_tokens long"


def write(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int | None = None,
    n_parts: int | None = None,
    file_bytes: int = 128 << 20,
) -> None:
    """Encode every row and write the token ids to a new ``path``, in ascending ``doc_id`` order.

    ``end_id`` is appended to each document, so a null or empty text has only that token. Rows with
    a null ``doc_id`` come first, and rows with duplicate ids are all stored, in deterministic order.
    The corpus is range-partitioned into ``n_parts`` partitions, by default based on its size. One
    task writes each as files of up to about ``file_bytes``. An empty table produces an empty store.

    Tasks write through ``pyarrow.fs``. A path it cannot access is rejected before any work starts.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    uri = folder.uri()
    id_bytes = 2 if max(encoder.n_ids - 1, end_id or 0) < 1 << 16 else 4
    filesystem, root = token_files.resolve_uri(uri)
    filesystem.get_file_info(root)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_docs, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_parts = n_parts or max(
        parallelism(spark), math.ceil(n_bytes / TEXT_BYTES_PER_PART)
    )

    samples = token_files.serialize_token_ids(
        encoder(_sample_dictionary_texts(docs, n_docs)), id_bytes, end_id
    )
    dictionary = token_files.train_dictionary(samples, DICTIONARY_BYTES)
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/dictionary") as stream:
        stream.write(dictionary)

    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches):
        batches = split_text_batches(batches, BATCH_BYTES)
        for file_number, first_batch in enumerate(batches):
            partition_id = first_batch["part"][0].as_py()
            filename = f"{partition_id:06}-{file_number:04}-{uuid.uuid4().hex}.tokens"
            writer = token_files.TokenFileWriter(
                f"{uri}/{filename}", dictionary, id_bytes
            )
            for batch in chain([first_batch], batches):
                ids = encoder(batch["text"].cast(pa.string()))
                writer.add(
                    batch["doc_id"],
                    token_files.serialize_token_ids(ids, id_bytes, end_id),
                )
                if writer.n_bytes >= file_bytes:
                    break
            index = writer.close()
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            row = (
                partition_id,
                file_number,
                filename,
                doc_ids[0],
                doc_ids[-1],
                len(index),
                int(index["n_tokens"].sum()),
            )
            yield pa.record_batch([[value] for value in row], schema=manifest_schema)

    sort_keys = ["doc_id", F.xxhash64("text")]
    files = (
        docs.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text(), F.spark_partition_id().alias("part"))
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    with session_defaults(spark, _SMALL_BATCH_CONF):
        files = materialize(files)
    file_offsets = with_running_totals(files, ["part", "number"], end=F.col("n_tokens"))
    manifest = file_offsets.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    )
    manifest.write.parquet(f"{path}/manifest")


def read(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents or ``doc_ids``.

    ``start`` is the document's token offset in the store. With ``packed``, ``token_ids`` is a binary
    column of little-endian unsigned 32-bit integers instead of an array.
    """
    uri = Folder(spark, path).uri()
    filesystem, root = token_files.resolve_uri(uri)
    with filesystem.open_input_stream(f"{root}/dictionary") as stream:
        dictionary = stream.read()
    files = spark.read.parquet(f"{path}/manifest")
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        first_id = F.col("first_id")
        last_id = F.col("last_id")
        files = files.where(
            F.exists(requested_ids, lambda doc_id: doc_id.between(first_id, last_id))
        )

    def read_files(batches):
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_batches = token_files.read(f"{uri}/{file['file']}", dictionary, doc_ids)
            for index, token_offsets, ids in doc_batches:
                columns = {
                    "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    "start": file["start"] + token_offsets,
                    "n_tokens": index["n_tokens"].astype(np.int64),
                    "token_ids": _build_token_id_array(ids, index["n_tokens"], packed),
                }
                yield pa.record_batch(columns)

    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
    partitioned_files = files.repartitionByRange(
        max(1, files.count()), "part", "number"
    )
    return partitioned_files.mapInArrow(read_files, schema)


def _sample_dictionary_texts(docs: DataFrame, n_docs: int) -> pa.StringArray:
    n_buckets = max(1, math.ceil(n_docs / DICTIONARY_SAMPLE_DOCS))
    sample = (
        docs.where(F.xxhash64("doc_id", "text") % n_buckets == 0)
        .select(F.substring(sanitize_text(), 1, DICTIONARY_SAMPLE_CHARS).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(DICTIONARY_SAMPLE_DOCS)
    )
    return sample.toArrow()["text"].combine_chunks().cast(pa.string())


def _build_token_id_array(
    ids: np.ndarray, lengths: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return to_list_array(ids.astype(np.int32), lengths)
    buffers = (4 * lengths_to_offsets(lengths)).astype(np.int32), ids.astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )

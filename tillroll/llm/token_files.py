"""Write a corpus as flat files of token ids that a training loop can memory-map.

A folder contains parts in ascending ``doc_id`` order, each made of three little-endian files:

* ``.bin``: the token ids of all its documents, 16-bit if the vocabulary fits, otherwise 32-bit;
* ``.idx``: zero-based, unsigned 64-bit token offsets, one per document plus a final end offset;
* ``.doc``: the non-null ``doc_id`` values as signed 64-bit integers.

The Parquet table ``manifest`` lists each part with its ``base``, the total token count of all
preceding parts. It is written last, so its presence marks the folder as complete.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import batched, chain
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from tillroll.llm.arrays import as_lists, as_packed, flatten_list_array
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.tasks import SLICE_ROWS, iter_bounded_slices, iter_text_slices
from tillroll.llm.word_cache import (
    ENCODE_SLICE_BYTES,
    WordCache,
    to_arrow_token_ids,
    get_or_build_on_worker,
    broadcast_tokenizer,
)
from tillroll.session import join_path, get_parallelism
from tillroll.sinks.folders import folder_exists, qualify_path, is_fully_written

MANIFEST_DIR = "manifest"
# Each part is written by a single task, and reading it loads all its offsets into memory.
DOCUMENTS_PER_PART = 2**18

_PART_SCHEMA = "part long, id_type string, documents long, tokens long"
_EXTENSIONS = ("bin", "idx", "doc")
_READ_SLICE_IDS = 2**20
_TEXTS_PER_CALL = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    n_parts: int | None = None,
) -> DataFrame:
    """Tokenize every text, append ``eos_token_id``, and write the files to a new folder.

    Returns the manifest. At most ``n_parts`` parts are written. The default is the session's
    shuffle partition count, or more if each part would exceed ``DOCUMENTS_PER_PART``. Each task
    writes to unique temporary files and renames them on completion, so task failures and retries
    are safe.

    Null and empty texts are encoded as just ``eos_token_id``. Rows with a null ``doc_id`` come
    first; rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if folder_exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; token files are written to a new folder"
        )
    location = qualify_path(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        Tokenizer.from_str(tokenizer.value["definition"]).get_vocab().values()
    )
    if not 0 <= eos_token_id < 2**31:
        raise ValueError(f"{eos_token_id} is no token id")
    id_type = "<u2" if max(max_token_id, eos_token_id) < 2**16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        cache = get_or_build_on_worker(tokenizer, _library_encoder)
        slices = iter_text_slices(
            chain([first_batch], batches), ENCODE_SLICE_BYTES, ENCODE_SLICE_BYTES
        )
        encoded = ((batch["doc_id"], cache.encode(batch["text"])) for batch in slices)
        part = TaskContext.get().partitionId()
        counts = _write_part(_part_path(location, part), encoded, eos_token_id, id_type)
        yield pa.RecordBatch.from_pylist([{"part": part, "id_type": id_type, **counts}])

    sort_keys = ["doc_id", xxhash64("text")]
    n_parts = n_parts or max(
        get_parallelism(spark), -(-docs.count() // DOCUMENTS_PER_PART)
    )
    part_stats = (
        select_id_and_text(docs)
        .repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _PART_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per part.
    base_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    part_stats.withColumn("base", base_offset).write.parquet(
        join_path(folder, MANIFEST_DIR)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the numpy ``id_type``, ``documents``, ``tokens`` and ``base`` of each ``part``."""
    if not is_fully_written(spark, join_path(folder, MANIFEST_DIR)):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    return spark.read.schema(f"{_PART_SCHEMA}, base long").parquet(
        join_path(folder, MANIFEST_DIR)
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and global token offset (``start``).

    Token ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers.
    """
    location = qualify_path(spark, folder)
    build_column, column_type = (
        (as_packed, "binary") if packed else (as_lists, "array<int>")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = _part_path(location, part["part"])
            for doc_ids, offsets, token_ids in _read_part(path, part["id_type"]):
                columns = [
                    doc_ids,
                    part["base"] + offsets[:-1],
                    build_column(token_ids, offsets - offsets[0]),
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "token_ids"])

    manifest = read_manifest(spark, folder)
    parts = manifest.repartitionById(max(manifest.count(), 1), col("part").cast("int"))
    return parts.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {column_type}"
    )


def _library_encoder(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        encoded_batches = (
            tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts, _TEXTS_PER_CALL)
        )
        return to_arrow_token_ids(
            [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
        )

    return WordCache(encode, definition)


def _part_path(location: str, part: int) -> str:
    return f"{location}/tokens-{part:06d}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _write_part(
    path: str,
    encoded: Iterator[tuple[pa.Array, pa.ListArray]],
    eos_token_id: int,
    id_type: str,
) -> dict[str, int]:
    filesystem, stem = _resolve_filesystem(path)
    folder = stem.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_paths = {
        extension: f"{folder}/.{uuid4().hex}.draft" for extension in _EXTENSIONS
    }
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_output_stream(temp_path))
            for temp_path in temp_paths.values()
        )
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for doc_ids, token_lists in encoded:
            token_ids, bounds = flatten_list_array(token_lists)
            ends = n_tokens + bounds[1:] + np.arange(1, len(bounds))
            tokens_file.write(
                np.insert(token_ids, bounds[1:], eos_token_id).astype(id_type).tobytes()
            )
            offsets_file.write(ends.astype("<u8").tobytes())
            doc_ids_file.write(doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(doc_ids), int(ends[-1])
    for extension, temp_path in temp_paths.items():
        filesystem.move(temp_path, f"{stem}.{extension}")
    return {"documents": n_docs, "tokens": n_tokens}


def _read_part(
    path: str, id_type: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, offsets and token ids of a part in bounded slices.

    Local files are memory-mapped; files in an object store are fetched with range reads.
    """
    filesystem, stem = _resolve_filesystem(path)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_input_file(f"{stem}.{extension}"))
            for extension in _EXTENSIONS
        )
        offsets = np.frombuffer(offsets_file.read(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()), non_null_ids]
        )
        for row_slice in iter_bounded_slices(
            np.diff(offsets), _READ_SLICE_IDS, SLICE_ROWS
        ):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            buffer = tokens_file.read_buffer(
                int(bounds[-1] - bounds[0]) * np.dtype(id_type).itemsize
            )
            yield doc_ids[row_slice], bounds, np.frombuffer(buffer, id_type).astype(
                np.int32
            )

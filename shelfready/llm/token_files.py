"""The token store file format. All numbers are little-endian.

    frames   one zstandard frame per document, holding token ids as 2- or 4-byte unsigned integers
    index    per document: document id, id validity flag, frame offset, frame size, token count
    footer   magic bytes, SHA-256 of the dictionary, bytes per token id, document count

All frames share one compression dictionary, so even short documents compress well and each can be
read independently.
"""

import hashlib
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

from shelfready.llm.arrays import bounded_slices, lengths_to_offsets

_MAGIC = b"TOKENS01"
_FOOTER_FORMAT = "<8s32sBQ"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_TOKENS_PER_READ = 1 << 21


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def serialize_token_ids(
    ids: pa.ListArray, id_bytes: int, end_id: int | None
) -> list[np.ndarray]:
    """Convert each document's token ids to the storage dtype, appending ``end_id`` if given."""
    flat_ids = ids.flatten().to_numpy().astype(f"<u{id_bytes}")
    ends = lengths_to_offsets(ids.value_lengths())[1:]
    if end_id is not None:
        flat_ids = np.insert(flat_ids, ends, end_id)
        ends = ends + np.arange(1, len(ends) + 1)
    return np.split(flat_ids, ends)[:-1]


def train_dictionary(samples: Sequence[np.ndarray], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few."""
    samples = [sample.tobytes() for sample in samples]
    try:
        size = min(max_bytes, sum(map(len, samples)) // 10)
        return zstandard.train_dictionary(size, samples, k=256, d=6, steps=1).as_bytes()
    except zstandard.ZstdError:
        return (_MAGIC + b"".join(samples))[:max_bytes]


class TokenFileWriter:
    """Streams documents into a new file. The file is valid once it is closed."""

    def __init__(self, uri: str, dictionary: bytes, id_bytes: int):
        filesystem, path = resolve_uri(uri)
        self._stream = filesystem.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        self._settings = hashlib.sha256(dictionary).digest(), id_bytes
        self._index = []
        self.n_bytes = 0

    def add(self, doc_ids: pa.Int64Array, documents: Sequence[np.ndarray]) -> None:
        """Append a batch of documents."""
        frames = [self._compressor.compress(ids) for ids in documents]
        entries = np.zeros(len(frames), _INDEX_ENTRY_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["size"], entries["n_tokens"] = list(map(len, frames)), list(
            map(len, documents)
        )
        entries["offset"] = (
            self._stream.tell() + lengths_to_offsets(entries["size"])[:-1]
        )
        self.n_bytes += self._stream.write(b"".join(frames)) + entries.nbytes
        self._index.append(entries)

    def close(self) -> np.ndarray:
        """Write the index and footer, close the file and return the index."""
        index = np.concatenate(self._index)
        footer = struct.pack(_FOOTER_FORMAT, _MAGIC, *self._settings, len(index))
        with self._stream as stream:
            stream.write(index.tobytes() + footer)
        return index


def read(
    uri: str, dictionary: bytes, doc_ids: Sequence[int] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document batches as (index entries, token offsets in the file, flattened token ids).

    If ``doc_ids`` is given, only the frames of those documents are fetched.
    """
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, index_end)
        magic, digest, id_bytes, n_docs = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} was written with another dictionary")
        index_bytes = n_docs * _INDEX_ENTRY_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INDEX_ENTRY_DTYPE
        )
        token_offsets = lengths_to_offsets(index["n_tokens"])

        if doc_ids is None:
            doc_slices = bounded_slices(index["n_tokens"], _TOKENS_PER_READ)
        else:
            positions = np.flatnonzero(
                index["has_id"] & np.isin(index["doc_id"], doc_ids)
            )
            doc_slices = (slice(position, position + 1) for position in positions)
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for doc_slice in doc_slices:
            bounds = lengths_to_offsets(index["size"][doc_slice]).tolist()
            frames = file.read_at(bounds[-1], index["offset"][doc_slice.start])
            ids = b"".join(
                decompress(frames[start:end]) for start, end in zip(bounds, bounds[1:])
            )
            yield index[doc_slice], token_offsets[doc_slice], np.frombuffer(
                ids, f"<u{id_bytes}"
            )

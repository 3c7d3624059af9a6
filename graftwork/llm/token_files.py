"""Token store file format and single-document lookups that do not require Spark.

::

    store.json              manifest with counts and token ID width; written last
    shards/<hex>.ids        raw little-endian token IDs of concatenated documents
    index/<part>.mph        key count, pilots, then one slot per key
    keys/                   Parquet: every (doc_id, copy)
    order/                  Parquet: the shards and their global token offsets

A key's hash selects its index partition, whose minimal perfect hash function selects the slot.
The index does not store keys, so each slot holds a fingerprint used to reject unknown keys.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graftwork.llm import perfect_hash
from graftwork.sources.files import arrow_path

MANIFEST = "store.json"
SHARD_NAME = "shards/%016x.ids"

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
LOCATION_FIELDS = ("shard", "offset", "start", "n_tokens")
SLOT_TYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in LOCATION_FIELDS)]
)

_COUNT_TYPE = np.dtype("<u8")
_HASHES = ("hash", "fingerprint")
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A token store on any file system accessible to both Spark and Arrow."""

    location: str
    id_bytes: int
    index_parts: int = 0
    n_documents: int = 0
    n_tokens: int = 0

    @classmethod
    def open(cls, location: str) -> TokenStore:
        """Open a completed store at a URI or an absolute local path."""
        with cls(location, id_bytes=0)._read(MANIFEST) as manifest:
            return cls(location, **json.loads(manifest.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if absent, using at most four small reads."""
        key_text = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        hashes = [
            xxh64_intdigest(f"{prefix}:{key_text}".encode(), _SPARK_HASH_SEED)
            for prefix in _HASHES
        ]
        key = np.array([hashes], np.uint64)
        with self._read(_index_name((hashes[0] >> 1) % self.index_parts)) as index:
            n_keys = int(_read_array(index, _COUNT_TYPE, 0)[0])
            if not n_keys:
                return None
            bucket = perfect_hash.compute_buckets(key, n_keys)[0]
            pilot = _read_array(
                index, perfect_hash.PILOT_TYPE, bucket, skip=_COUNT_TYPE.itemsize
            )
            slot_index = perfect_hash.compute_slots(key, pilot, n_keys)[0]
            (slot,) = _read_array(
                index, SLOT_TYPE, slot_index, skip=_slots_offset(n_keys)
            )
        if slot["fingerprint"] != key[0, 1]:
            return None
        with self.open_shard(slot["shard"]) as shard_file:
            return self.read_ids(shard_file, slot["offset"], slot["n_tokens"])

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def key_columns(self) -> dict[str, Column]:
        """Derive ``hash``, ``fingerprint`` and index ``part`` from ``doc_id`` and ``copy``."""
        key_text = F.concat_ws(":", "copy", "doc_id")
        hashes = {
            prefix: F.xxhash64(F.concat(F.lit(f"{prefix}:"), key_text))
            for prefix in _HASHES
        }
        partition_id = F.shiftrightunsigned(hashes["hash"], 1) % self.index_parts
        return {**hashes, "part": partition_id.cast("int")}

    def create_shard(self) -> tuple[int, pa.NativeFile]:
        """Create a shard with a random ID, so that task attempts never share a file."""
        shard_id = uuid.uuid4().int % (1 << 62)
        return shard_id, self._create(SHARD_NAME % shard_id)

    def open_shard(self, shard_id: int) -> pa.NativeFile:
        return self._read(SHARD_NAME % shard_id)

    def read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        return _read_array(shard_file, self.id_type, offset, count)

    def write_index(self, partition_id: int, locations: pa.RecordBatch | None) -> None:
        """Atomically write the index for rows with ``key_columns`` and ``LOCATION_FIELDS``."""
        keys = (
            np.zeros((0, 2), np.uint64)
            if locations is None
            else _extract_hash_keys(locations)
        )
        pilots = perfect_hash.find_pilots(keys)
        slots = np.zeros(len(keys), SLOT_TYPE)
        if len(keys):
            slot_indices = _slot_numbers(keys, pilots, len(keys))
            slots["fingerprint"][slot_indices] = keys[:, 1]
            for name in LOCATION_FIELDS:
                slots[name][slot_indices] = locations[name].to_numpy()
        temp_path = f"index/.draft-{uuid.uuid4().hex}"
        with self._create(temp_path) as index:
            for section in (np.array([len(keys)], _COUNT_TYPE), pilots, slots):
                index.write(section.tobytes())
        fs, root = self._root
        fs.move(f"{root}/{temp_path}", f"{root}/{_index_name(partition_id)}")

    def find(
        self, partition_id: int, key_batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``key_columns`` in an index partition; return a match mask and matched slots."""
        keys = _extract_hash_keys(key_batch)
        with self._read(_index_name(partition_id)) as index:
            n_keys = int(_read_array(index, _COUNT_TYPE, 0)[0])
            n_buckets = perfect_hash.bucket_count(n_keys)
            pilots = _read_array(
                index, perfect_hash.PILOT_TYPE, 0, n_buckets, _COUNT_TYPE.itemsize
            )
            slots = _read_array(index, SLOT_TYPE, 0, n_keys, _slots_offset(n_keys))
        if not n_keys:
            return np.zeros(len(keys), bool), slots
        candidate_slots = slots[_slot_numbers(keys, pilots, n_keys)]
        is_match = candidate_slots["fingerprint"] == keys[:, 1]
        return is_match, candidate_slots[is_match]

    @cached_property
    def _root(self) -> tuple[FileSystem, str]:
        return arrow_path(self.location)

    def _read(self, name: str) -> pa.NativeFile:
        fs, root = self._root
        return fs.open_input_file(f"{root}/{name}")

    def _create(self, name: str) -> pa.NativeFile:
        fs, root = self._root
        fs.create_dir(f"{root}/{name}".rpartition("/")[0])
        return fs.open_output_stream(f"{root}/{name}")


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _extract_hash_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in _HASHES]).view(np.uint64)


def _slot_numbers(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    return perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )


def _slots_offset(n_keys: int) -> int:
    pilot_bytes = perfect_hash.bucket_count(n_keys) * perfect_hash.PILOT_TYPE.itemsize
    return _COUNT_TYPE.itemsize + pilot_bytes


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    """Read a slice of the array stored at byte offset ``skip``. Raise if the file is truncated."""
    content = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)

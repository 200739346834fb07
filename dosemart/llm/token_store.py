"""Sharded binary storage for token ids, with constant-time lookup by document id.

A store is a directory containing the following files. All binary data is little-endian.

- `shard-N.ids`: raw 16- or 32-bit token ids. Shards and their documents are sorted by ascending
  document id, so a trainer can read them as a single stream.
- `index-N.mph`: the index for keys that hash to partition N. Contains the key count, the pilots of a
  minimal perfect hash, and one slot per key with its fingerprint, shard, offset and length.
- `documents.parquet`: the document list, needed because the index cannot enumerate its keys.
- `manifest.json`, written last: the token id dtype and each shard's start offset in the stream.

Tasks read and write these files directly through pyarrow. A file is renamed to its final path only
once it is complete, and a retried task writes identical bytes.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from dosemart.llm import perfect_hash
from dosemart.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    from_lists,
    mix64,
    lengths_to_offsets,
)
from dosemart.llm.documents import slice_batch, sanitize_text
from dosemart.llm.id_ranges import IdRanges
from dosemart.llm.text_encoder import TEXT_BYTES_PER_CALL, TextEncoder
from dosemart.storage.files import FileSystem

_COUNT = np.dtype("<u8")
_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_SHARD = "shard-{:06d}.ids"
_INDEX = "index-{:06d}.mph"
_MANIFEST = "manifest.json"
_DOCUMENTS = "documents.parquet"
_LOCATION_SCHEMA = (
    "doc_id bigint, occurrence int, shard int, offset bigint, n_tokens bigint"
)


def _fingerprints(doc_ids: pa.Array, occurrences: pa.Array) -> np.ndarray:
    """Return 64-bit key hashes, which are collision-free among first occurrences of non-null ids."""
    tags = 2 * np.asarray(occurrences).astype(np.uint64) + np.asarray(doc_ids.is_null())
    return mix64(
        mix64(np.asarray(doc_ids.fill_null(0)).view(np.uint64)) + tags * GOLDEN_GAMMA
    )


def _number_occurrences(doc_ids: pa.Array, id_counts: Counter) -> pa.Array:
    occurrences = []
    for doc_id in doc_ids.to_pylist():
        occurrences.append(id_counts[doc_id])
        id_counts[doc_id] += 1
    return pa.array(occurrences, pa.int32())


def _find_slots(
    keys: np.ndarray, read_items: Callable[[np.dtype, int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Look up each key's slot in one index file. A missing key gets a slot whose fingerprint does not match.

    `read_items(dtype, offset, indices)` returns the items at `indices` of the array starting at byte `offset`.
    """
    num_keys = int(read_items(_COUNT, 0, np.array([0]))[0])
    if not num_keys:
        return np.array([(~key, 0, 0, 0) for key in keys], _SLOT)
    pilots = read_items(
        perfect_hash.PILOT,
        _COUNT.itemsize,
        perfect_hash.compute_buckets(keys, num_keys),
    )
    slots_offset = (
        _COUNT.itemsize
        + perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT.itemsize
    )
    return read_items(
        _SLOT, slots_offset, perfect_hash.compute_slots(keys, pilots, num_keys)
    )


@dataclass(frozen=True)
class TokenStore:
    """Tokenized documents keyed by a nullable `doc_id` and an `occurrence`, which is 0 unless the id is duplicated."""

    location: str
    id_type: str
    shard_starts: tuple[int, ...] = ()

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        encoder: TextEncoder,
        location: str,
        end_id: int,
        documents_per_shard: int = 50_000,
    ) -> "TokenStore":
        """Tokenize each row's full `text`, append `end_id`, and write to `location`, which must not exist yet.

        Null text is treated as empty. Null ids sort first. Rows with the same id are ordered by text
        and numbered as occurrences 0, 1 and so on. Other columns are ignored.
        """
        fs = FileSystem(docs_df.sparkSession, location)
        if fs.exists(location):
            raise FileExistsError(location)
        fs.make_folder(location)
        partial_store = cls(
            fs.qualified(location),
            "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4",
        )
        shard_ranges = IdRanges.of(docs_df, documents_per_shard)
        sorted_df = (
            docs_df.select(
                col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
            )
            .withColumn("shard", shard_ranges.place()["number"])
            .repartitionById(shard_ranges.count, "shard")
            .sortWithinPartitions("doc_id", "text")
        )
        written_df = sorted_df.mapInArrow(
            lambda batches: partial_store._write_shard(batches, encoder, end_id),
            _LOCATION_SCHEMA,
        )
        written_df.write.parquet(f"{partial_store.location}/{_DOCUMENTS}")

        locations_df = partial_store._places(docs_df.sparkSession)
        shard_sizes = dict(locations_df.groupBy("shard").sum("n_tokens").collect())
        starts = tuple(
            accumulate(
                (shard_sizes.get(shard, 0) for shard in range(shard_ranges.count - 1)),
                initial=0,
            )
        )
        store = cls(partial_store.location, partial_store.id_type, starts)
        indexed_df = store._by_index_part(locations_df).applyInArrow(
            lambda partition: store._write_index(partition), "part int"
        )
        for empty_partition in set(range(shard_ranges.count)) - {
            row.part for row in indexed_df.collect()
        }:
            with store._writing(_INDEX.format(empty_partition)) as file:
                file.write(bytes(_COUNT.itemsize))
        fs.write_text(
            f"{location}/{_MANIFEST}",
            json.dumps({"id_type": store.id_type, "shard_starts": starts}),
        )
        return store

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open a completed store at a URI or absolute local path. Neither this nor `get` needs a Spark session."""
        with cls(location, "")._reading(_MANIFEST) as file:
            manifest = json.loads(file.read())
        return cls(location, manifest["id_type"], tuple(manifest["shard_starts"]))

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray:
        """Return a document's token ids in four small reads, regardless of store size. Raise KeyError if missing."""
        key = _fingerprints(pa.array([doc_id], pa.int64()), pa.array([occurrence]))
        with self._reading(_INDEX.format(self._parts_of(key)[0])) as index_file:

            def read_items(
                dtype: np.dtype, offset: int, indices: np.ndarray
            ) -> np.ndarray:
                return np.frombuffer(
                    index_file.read_at(
                        dtype.itemsize, offset + indices[0] * dtype.itemsize
                    ),
                    dtype,
                )

            slot = _find_slots(key, read_items)
        if slot["fingerprint"] != key:
            raise KeyError(doc_id)
        return self._read_ids(slot["shard"][0], slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `occurrence` of every document."""
        return self._places(spark).select("doc_id", "occurrence")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by `doc_id` and an optional `occurrence` column. Missing keys are omitted.

        Returns one row per distinct key with its `start` offset in the global token stream, its
        `n_tokens`, and its `ids` as little-endian unsigned 32-bit integers.
        """
        occurrence = coalesce(
            col("occurrence") if "occurrence" in keys_df.columns else lit(0), lit(0)
        )
        keys_df = keys_df.select(
            col("doc_id").cast("bigint"), occurrence.cast("int").alias("occurrence")
        ).distinct()
        return (
            self._by_index_part(keys_df)
            .applyInArrow(lambda partition: self._look_up(partition), _LOCATION_SCHEMA)
            .repartitionById(len(self.shard_starts), "shard")
            .sortWithinPartitions("offset")
            .mapInArrow(
                self._read_shard,
                "doc_id bigint, occurrence int, start bigint, n_tokens bigint, ids binary",
            )
        )

    def _places(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_LOCATION_SCHEMA).parquet(
            f"{self.location}/{_DOCUMENTS}"
        )

    def _parts_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the index partition of each fingerprint. The partition count equals the shard count."""
        return (fingerprints % np.uint64(len(self.shard_starts))).astype(np.int32)

    def _by_index_part(self, keys_df: DataFrame) -> GroupedData:
        @arrow_udf("int")
        def compute_partition(doc_ids: pa.Array, occurrences: pa.Array) -> pa.Array:
            return pa.array(self._parts_of(_fingerprints(doc_ids, occurrences)))

        return keys_df.withColumn(
            "part", compute_partition("doc_id", "occurrence")
        ).groupBy("part")

    def _path(self, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
        uri = (
            f"file://{self.location}"
            if self.location.startswith("/")
            else self.location
        )
        return pyarrow.fs.FileSystem.from_uri(
            quote(f"{uri}/{name}", safe="/:@").replace("s3a://", "s3://", 1)
        )

    def _reading(self, name: str) -> pa.NativeFile:
        fs, path = self._path(name)
        return fs.open_input_file(path)

    @contextmanager
    def _writing(self, name: str) -> Iterator[pa.NativeFile]:
        fs, temp_path = self._path(f"_{name}-{uuid.uuid4().hex}")
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, self._path(name)[1])

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_batch(
                pc.binary_length(batch["text"]), TEXT_BYTES_PER_CALL
            )
        )
        for shard, shard_chunks in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            tokens_written, id_counts = 0, Counter()
            with self._writing(_SHARD.format(shard)) as file:
                for chunk in shard_chunks:
                    offsets, token_ids = from_lists(encoder.encode(chunk["text"]))
                    file.write(
                        np.insert(token_ids.to_numpy(), offsets[1:], end_id).astype(
                            self.id_type
                        )
                    )
                    offsets += tokens_written + np.arange(len(offsets))
                    tokens_written = offsets[-1]
                    keys = {
                        "doc_id": chunk["doc_id"],
                        "occurrence": _number_occurrences(chunk["doc_id"], id_counts),
                    }
                    locations = {
                        "shard": chunk["shard"],
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(keys | locations)

    def _write_index(self, locations: pa.Table) -> pa.Table:
        keys = _fingerprints(locations["doc_id"], locations["occurrence"])
        pilots = perfect_hash.find_pilots(keys)
        slot_ids = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
        )
        slots = np.zeros(len(keys), _SLOT)
        for name in _SLOT.names:
            slots[name][slot_ids] = (
                keys if name == "fingerprint" else locations[name].to_numpy()
            )
        with self._writing(_INDEX.format(locations["part"][0].as_py())) as file:
            file.write(
                np.array(len(keys), _COUNT).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return locations.select(["part"])[:1]

    def _look_up(self, requested_keys: pa.Table) -> pa.Table:
        fingerprints = _fingerprints(
            requested_keys["doc_id"], requested_keys["occurrence"]
        )
        with self._reading(_INDEX.format(requested_keys["part"][0].as_py())) as file:
            index_bytes = file.read()

        def read_items(dtype: np.dtype, offset: int, indices: np.ndarray) -> np.ndarray:
            return np.frombuffer(index_bytes, dtype, indices.max() + 1, offset)[indices]

        slots = _find_slots(fingerprints, read_items)
        columns = {name: requested_keys[name] for name in ("doc_id", "occurrence")}
        columns |= {
            "shard": slots["shard"],
            "offset": slots["offset"],
            "n_tokens": slots["n_tokens"].astype(np.int64),
        }
        return pa.table(columns).filter(slots["fingerprint"] == fingerprints)

    def _read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read token ids for the given ranges of a shard, coalescing adjacent ranges into a single read."""
        itemsize = np.dtype(self.id_type).itemsize
        ends = offsets + lengths
        has_gap = offsets[1:] != ends[:-1]
        ranges = zip(
            offsets[np.append(True, has_gap)],
            ends[np.append(has_gap, True)],
            strict=True,
        )
        with self._reading(_SHARD.format(shard)) as file:
            data = b"".join(
                file.read_at((end - start) * itemsize, start * itemsize)
                for start, end in ranges
            )
        if len(data) != lengths.sum() * itemsize:
            raise OSError(
                f"shard {shard} of {self.location} is shorter than its index says"
            )
        return np.frombuffer(data, self.id_type)

    def _read_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_batch(batch["n_tokens"]):
                shards, offsets, lengths = (
                    batch[name][rows].to_numpy()
                    for name in ("shard", "offset", "n_tokens")
                )
                token_ids = as_binary(
                    4 * lengths_to_offsets(lengths),
                    self._read_ids(shards[0], offsets, lengths).astype("<u4"),
                )
                columns = {name: batch[name][rows] for name in ("doc_id", "occurrence")}
                starts = self.shard_starts[shards[0]] + offsets
                yield pa.record_batch(
                    columns | {"start": starts, "n_tokens": lengths, "ids": token_ids}
                )

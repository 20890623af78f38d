"""Token ids stored as raw binary shards, with a minimal perfect hash index for random access by document.

A store is a directory on storage shared by all executors:

    tokens/<shard>.bin   Raw little-endian token ids. Reading shards in filename order yields document id order.
    index/<part>.mph     A length-prefixed serialized hash function, then one `_INDEX_RECORD_DTYPE` record per slot.
    keys/                Parquet: the `doc_id` and `copy` of every stored document.
    manifest.json        The token id dtype and the sizes of the shards and index parts. Written last.

A key is a document id plus a zero-based copy number that distinguishes rows with the same id. The index stores only a
fingerprint of each key, used to reject unknown keys. A lookup reads one bounded-size hash function, one index record
and the token ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.files import resolve_hadoop_path, escape_glob
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.arrays import lengths_to_offsets, find_run_starts
from pricetrail.llm.batches import iter_chunks
from pricetrail.llm.binary_files import open_file, publishing, read_ranges
from pricetrail.llm.perfect_hash import PerfectHash, hash_keys
from pricetrail.llm.tokenizing import BatchEncoder

_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"
_PART_SEED, _FINGERPRINT_SEED = 1_000, 1_001
_CHUNK_BYTES = 20 << 20


@dataclass(frozen=True)
class TokenStore:
    """A read-only handle to a fully written token store.

    Attributes:
        path: The store's root directory.
        dtype: The NumPy dtype of the token ids: 16-bit if the vocabulary fits, otherwise 32-bit.
        shard_tokens: The number of tokens in each shard. An empty shard has no file.
        part_keys: The number of keys in each index part. An empty part has no file.
    """

    path: str
    dtype: str
    shard_tokens: list[int]
    part_keys: list[int]

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open a store by absolute path or URI. Fails for a partially written store, which has no manifest."""
        with open_file(f"{path}/manifest.json") as file:
            return cls(str(path), **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Read one document's token ids without Spark, e.g. in a training loop. Raises KeyError for an unknown key."""
        key = pa.record_batch(
            {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        )
        part = int(_parts(key["doc_id"], key["copy"], len(self.part_keys))[0])
        location = self._locate(key, part)
        if not len(location):
            raise KeyError((doc_id, copy))
        [token_batch] = self._load([location])
        return np.frombuffer(token_batch["ids"][0].as_py(), "<u4")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents by `doc_id` and `copy`, dropping unknown keys.

        Adds `start` (the document's global token offset), `n_tokens`, and `ids` (a binary column of little-endian
        unsigned 32-bit integers).
        """

        def locate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, key_batch in _split_batches_by_column(batches, "part"):
                yield self._locate(key_batch, part)

        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), F.col("copy").cast("long")
        ).filter(F.col("copy") >= 0)
        by_part = (
            _with_index_part(lookup_keys, len(self.part_keys))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        locations = by_part.mapInArrow(
            locate_keys, f"doc_id long, copy long, {_LOCATION_SCHEMA}"
        )
        # Location rows are tiny but their payloads are large, so the partition count must not depend on shuffle size.
        by_shard = locations.repartitionById(
            max(len(self.shard_tokens), 1), F.col("shard").cast("int")
        )
        output_schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            self._load, output_schema
        )

    def _locate(self, key_batch: pa.RecordBatch, part: int) -> pa.RecordBatch:
        """Look up keys in one index part and return the matches with their shard locations."""
        keys, rows, records = (
            _keys(key_batch["doc_id"], key_batch["copy"]),
            np.zeros(0, np.int64),
            np.zeros(0, _INDEX_RECORD_DTYPE),
        )
        if self.part_keys[part]:
            with open_file(_index_path(self.path, part)) as file:
                header_size = int.from_bytes(file.read(8), "little")
                slots = PerfectHash.from_bytes(file.read(header_size)).slots(keys)
                rows = np.argsort(slots)[np.count_nonzero(slots < 0) :]
                offsets = 8 + header_size + _INDEX_RECORD_DTYPE.itemsize * slots[rows]
                chunks = read_ranges(
                    file, offsets, np.full(len(rows), _INDEX_RECORD_DTYPE.itemsize)
                )
                records = np.frombuffer(
                    b"".join(chain.from_iterable(data for _, data in chunks)),
                    _INDEX_RECORD_DTYPE,
                )
        is_match = records["fingerprint"] == hash_keys(keys[rows], _FINGERPRINT_SEED)
        matched_keys = key_batch.take(rows[is_match])
        locations = {
            name: records[name][is_match].astype(np.int64) for name in _LOCATION_COLUMNS
        }
        return pa.record_batch(
            {
                "doc_id": matched_keys["doc_id"],
                "copy": matched_keys["copy"],
                **locations,
            }
        )

    def _load(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_starts = lengths_to_offsets(np.array(self.shard_tokens, np.int64))
        bytes_per_token = np.dtype(self.dtype).itemsize
        for shard, locations in _split_batches_by_column(batches, "shard"):
            offsets = locations["offset"].to_numpy()
            n_tokens = locations["n_tokens"].to_numpy()
            with open_file(_shard_path(self.path, shard)) as file:
                for rows, payloads in read_ranges(
                    file, offsets * bytes_per_token, n_tokens * bytes_per_token
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": locations["doc_id"][rows],
                            "copy": locations["copy"][rows],
                            "start": shard_starts[shard] + offsets[rows],
                            "n_tokens": n_tokens[rows],
                            "ids": [
                                np.frombuffer(payload, self.dtype)
                                .astype("<u4")
                                .tobytes()
                                for payload in payloads
                            ],
                        }
                    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize each document in full, append `end_id`, and write the token ids to a new directory.

    Writes one shard per shuffle partition. A null or empty text produces only `end_id`. Null document ids sort first,
    and rows with duplicate ids are all stored, ordered by text hash. Invalid UTF-8 bytes are encoded as U+FFFD.
    Writes are idempotent: a retried task produces the same bytes.
    """
    file_system, hadoop_path = resolve_hadoop_path(docs.sparkSession, str(path))
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    path = file_system.makeQualified(hadoop_path).toString()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(BatchEncoder(tokenizer_json).largest_id, end_id) < 1 << 16
        else "<u4"
    )

    locations = stage_to_parquet(
        _write_shards(docs, path, tokenizer_json, end_id, dtype), "token-places"
    )
    shard_stats = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"), F.count("*").alias("n_docs"))
        .collect()
    )
    numbered = with_window_measures(
        WindowBlocks.plan(locations, ["doc_id"], ["shard", "offset"]), copy=row_number()
    )
    entries = stage_to_parquet(
        numbered.withColumn("copy", F.col("copy") - 1), "token-entries"
    )
    entries.select("doc_id", "copy").write.parquet(f"{path}/keys")
    n_parts = sum(row.n_docs for row in shard_stats) // keys_per_part + 1
    part_stats = _write_index(entries, path, n_parts).collect()

    n_shards = max((row.shard + 1 for row in shard_stats), default=0)
    manifest = {
        "dtype": dtype,
        "shard_tokens": _to_file_sizes(shard_stats, n_shards),
        "part_keys": _to_file_sizes(part_stats, n_parts),
    }
    with publishing(f"{path}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore(path, **manifest)


def read_token_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Read all stored documents, with the same schema as `TokenStore.fetch`."""
    return store.fetch(
        spark.read.schema("doc_id long, copy long").parquet(
            f"{escape_glob(store.path)}/keys"
        )
    )


def _write_shards(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, dtype: str
) -> DataFrame:
    """Write one shard per partition and return each document's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Each task has one core, so extra threads would only add memory overhead from their caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = BatchEncoder(tokenizer_json)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with publishing(_shard_path(path, shard)) as file:
            for chunk in iter_chunks(chain([first_batch], batches), _CHUNK_BYTES):
                for rows, ids, offsets in encoder.encode(chunk["text"]):
                    file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
                    doc_offsets = tokens_written + offsets + np.arange(len(offsets))
                    locations = {
                        "shard": np.full(len(doc_offsets) - 1, shard),
                        "offset": doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": chunk["doc_id"][rows], **locations}
                    )
                    tokens_written = doc_offsets[-1]

    # The input partition id is the last range key, which spreads heavily duplicated rows across shards to avoid skew.
    range_keys = (
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    partitioned_docs = docs.select(*range_keys, "text").repartitionByRange(
        "doc_id", "tie", "origin"
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    return sorted_docs.mapInArrow(write_partition, f"doc_id long, {_LOCATION_SCHEMA}")


def _write_index(entries: DataFrame, path: str, n_parts: int) -> DataFrame:
    """Write the index parts and return the number of keys in each."""

    def write_part(part_entries: pa.Table) -> pa.Table:
        keys = _keys(part_entries["doc_id"], part_entries["copy"])
        perfect_hash = PerfectHash.build(keys)
        records = np.zeros(len(keys), _INDEX_RECORD_DTYPE)
        slots = perfect_hash.slots(keys)
        header = perfect_hash.to_bytes()
        records["fingerprint"][slots] = hash_keys(keys, _FINGERPRINT_SEED)
        for name in _LOCATION_COLUMNS:
            records[name][slots] = part_entries[name].to_numpy()
        with publishing(_index_path(path, part_entries["part"][0].as_py())) as file:
            file.write(len(header).to_bytes(8, "little") + header + records.tobytes())
        return pa.table({"part": part_entries["part"][:1], "size": [len(keys)]})

    return (
        _with_index_part(entries, n_parts)
        .groupBy("part")
        .applyInArrow(write_part, "part long, size long")
    )


def _keys(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    is_null = doc_ids.is_null().cast(pa.int64())
    return np.stack(
        [column.to_numpy() for column in (doc_ids.fill_null(0), copies, is_null)],
        axis=1,
    )


def _parts(doc_ids: pa.Array, copies: pa.Array, n_parts: int) -> np.ndarray:
    return (hash_keys(_keys(doc_ids, copies), _PART_SEED) % n_parts).astype(np.int64)


def _with_index_part(df: DataFrame, n_parts: int) -> DataFrame:
    def assign_parts(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(_parts(doc_ids, copies, n_parts))

    return df.withColumn("part", F.arrow_udf(assign_parts, "long")("doc_id", "copy"))


def _split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of equal `column` values, yielding each value with its rows."""
    for batch in batches:
        values = batch[column].to_numpy()
        run_starts = find_run_starts(values).tolist()
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            yield int(values[start]), batch[start:stop]


def _to_file_sizes(rows: list[Row], n_files: int) -> list[int]:
    """Return `size` values indexed by file number (each row's first field), with 0 for missing files."""
    size_by_file = {row[0]: row["size"] for row in rows}
    return [size_by_file.get(file_index, 0) for file_index in range(n_files)]


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/tokens/{shard:07d}.bin"


def _index_path(path: str, part: int) -> str:
    return f"{path}/index/{part:07d}.mph"

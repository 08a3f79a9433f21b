"""Store a tokenized corpus as compressed shards with random access to individual documents.

Each document is a zstandard frame of its little-endian token IDs. Short frames compress poorly on
their own, so all frames share a dictionary trained on sample token ID arrays. Directory layout:

    dictionary.bin   the shared compression dictionary
    shards/*.bin     a magic number, the SHA-256 of the dictionary, then frames sorted by doc_id
    index/           Parquet: doc_id, start, n_tokens, shard, offset, length
    manifest.json    the token ID dtype, end-of-document token ID and dictionary hash; written last

Each task attempt writes a uniquely named shard. The index references only shards from successful attempts.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, batch_slices, run_offsets, prefix_sums
from radiolog.llm.chunks import ENCODING_BLOCK_BYTES, id_type
from radiolog.llm.dictionaries import SAMPLE_TEXTS, sample_short_texts, train_dictionary
from radiolog.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    rebatch_by_bytes,
    map_batches,
    text_or_empty,
)
from radiolog.llm.tokenizer import TextEncoder
from radiolog.plans.projections import array_literal
from radiolog.plans.scratch import staged
from radiolog.schemas import LONG
from radiolog.sources.files import Location

MAGIC = b"TOKZSTD1"
COMPRESSION_LEVEL = 3

_LOCATION_SCHEMA = "shard string, offset long, length long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    dictionary_sample_size: int = SAMPLE_TEXTS,
) -> "TokenFiles":
    """Tokenize each text, append `end_id` and write the token IDs to a new `folder`, sorted by document ID.

    The dictionary is trained on at most `dictionary_sample_size` short documents. Null or empty text
    is encoded as just `end_id`. No rows are dropped: null document IDs sort first, and duplicate IDs
    are ordered by text hash. Empty input produces a folder with no shards. Tasks write through pyarrow,
    which must support the folder's file system (a shared mount, HDFS, S3, GCS or Azure).
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_file)
    target = Location(spark, folder)
    if target.children(""):
        raise FileExistsError(f"{folder} is not empty")
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col)
    )

    serializer = _Serializer(encoder, end_id, id_type(max(encoder.n_ids, end_id + 1)))
    dictionary = train_dictionary(
        serializer.ids_of(sample_short_texts(texts_df, dictionary_sample_size))
    )
    (target / "shards").make_folder()
    (target / "dictionary.bin").write_bytes(dictionary)
    shard_io = _ShardIO((target / "shards").uri, dictionary, serializer.dtype)

    serializer_bc = spark.sparkContext.broadcast(serializer)
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    schema = f"part int, doc_id long, start long, n_tokens long, {_LOCATION_SCHEMA}"
    index_df = staged(
        map_batches(
            sorted_df,
            lambda batches: shard_io.write(batches, serializer_bc.value),
            schema,
        )
    )
    _with_global_starts(index_df).write.parquet(str(target / "index"))

    manifest = {
        "id_type": shard_io.dtype.str,
        "end_id": end_id,
        "dictionary_sha256": shard_io.digest.hex(),
    }
    (target / "manifest.json").write_text(json.dumps(manifest))
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the output of a completed `write_token_files` call."""

    def __init__(self, spark: SparkSession, folder: str):
        source = Location(spark, folder)
        manifest = json.loads((source / "manifest.json").read_text())
        dictionary = (source / "dictionary.bin").read_bytes()
        self._shards = _ShardIO(
            (source / "shards").uri, dictionary, np.dtype(manifest["id_type"])
        )
        if self._shards.digest.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder} is not the one that it was written with"
            )
        schema = f"doc_id long, start long, n_tokens long, {_LOCATION_SCHEMA}"
        self.index = spark.read.schema(schema).parquet(str(source / "index"))

    def read(self, index: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for all documents, or for the given index rows.

        `start` is the document's token offset in the corpus. If `packed` is true, `ids` is a binary
        column of little-endian unsigned 32-bit integers instead of an array.
        """
        shard_io = self._shards

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for index_rows in chain.from_iterable(map(_coalesce_reads, batches)):
                token_ids = shard_io.read(index_rows)
                ids_column = (
                    token_ids.astype("<u4").to_binary()
                    if packed
                    else token_ids.astype(np.int32).to_lists()
                )
                yield index_rows["doc_id"], index_rows[
                    "start"
                ], token_ids.lengths, ids_column

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return map_batches(self.index if index is None else index, read_batches, schema)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of a single document, reading only its frame."""
        index_rows = (
            self.index.where(F.col("doc_id") == doc_id)
            .orderBy("start")
            .limit(1)
            .toArrow()
        )
        if not len(index_rows):
            raise KeyError(doc_id)
        return self._shards.read(pa.concat_batches(index_rows.to_batches()))[0]


@dataclass(frozen=True)
class _Serializer:
    encoder: TextEncoder
    end_id: int
    dtype: np.dtype

    def ids_of(self, texts: pa.Array) -> Ragged:
        token_ids = self.encoder.encode(texts).astype(self.dtype)
        return Ragged.of_lengths(
            np.insert(token_ids.values, token_ids.offsets[1:], self.end_id),
            token_ids.lengths + 1,
        )


@dataclass(frozen=True)
class _ShardIO:
    """Shard reader and writer that can be serialized to Spark tasks."""

    folder_uri: str
    dictionary: bytes
    dtype: np.dtype

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def write(
        self, batches: Iterator[pa.RecordBatch], serializer: _Serializer
    ) -> Iterator[Columns]:
        """Write a partition as one shard and yield its index rows, with shard-relative `start` offsets."""
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        fs, path = self._resolve(name)
        with fs.open_output_stream(path) as shard:
            shard.write(MAGIC + self.digest)
            token_offset = 0
            for batch in rebatch_by_bytes(
                chain([first_batch], batches), ENCODING_BLOCK_BYTES
            ):
                token_ids = serializer.ids_of(batch["text"])
                frames = Ragged.of_bytes(
                    pa.array([compressor.compress(row) for row in token_ids])
                )
                location_cols = (
                    pa.repeat(name, len(token_ids)),
                    shard.tell() + frames.starts,
                    frames.lengths,
                )
                shard.write(frames.values)
                yield np.full(len(token_ids), partition_id), batch[
                    "doc_id"
                ], token_offset + token_ids.starts, token_ids.lengths, *location_cols
                token_offset += len(token_ids.values)

    def read(self, places: pa.RecordBatch) -> Ragged:
        """Read the token IDs for index rows whose frames are contiguous within a single shard."""
        name = places["shard"][0].as_py()
        lengths = places["length"].to_numpy()
        header = MAGIC + self.digest
        fs, path = self._resolve(name)
        with fs.open_input_file(path) as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(f"shard {name} was not written with this dictionary")
            compressed = shard.read_at(int(lengths.sum()), places["offset"][0].as_py())
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        frames = Ragged.of_lengths(np.frombuffer(compressed, np.uint8), lengths)
        decompressed = pa.array([decompressor.decompress(frame) for frame in frames])
        return Ragged.of_bytes(decompressed).view(self.dtype)

    def _resolve(self, name: str) -> tuple[FileSystem, str]:
        uri = quote(f"{self.folder_uri}/{name}", safe=":/@")
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _with_global_starts(places: DataFrame) -> DataFrame:
    """Convert `start` to a global offset by adding the token count of all preceding shards."""
    token_counts = dict(places.groupBy("part").agg(F.sum("n_tokens")).collect())
    shard_offsets = prefix_sums(
        np.array(
            [
                token_counts.get(part, 0)
                for part in range(max(token_counts, default=0) + 1)
            ]
        )
    )
    base_offset = F.get(array_literal(shard_offsets.tolist(), LONG), F.col("part"))
    return places.withColumn("start", F.col("start") + base_offset).drop("part")


def _coalesce_reads(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous batches that can each be fetched with one size-bounded read."""
    lengths = places["length"].to_numpy()
    shard_boundaries = run_offsets(
        places["shard"].dictionary_encode().indices.to_numpy()
    )
    gap_boundaries = run_offsets(
        places["offset"].to_numpy() - prefix_sums(lengths)[:-1]
    )
    for start, end in pairwise(np.union1d(shard_boundaries, gap_boundaries)):
        contiguous_rows = places[start:end]
        yield from (
            contiguous_rows[row_slice]
            for row_slice in batch_slices(
                contiguous_rows["n_tokens"].to_numpy(), BLOCK_BYTES
            )
        )

"""Write a tokenized corpus to shards, pre-shuffled into training order.

Documents are packed into fixed-length sequences, and a keyed permutation assigns each sequence a
slot (its position in training order). Shard ``n`` holds the ``n``-th range of slots at a fixed
stride, so a trainer reads the files sequentially and needs only its next slot number to resume.

A complete folder has ``shard-*.bin``, a Parquet ``index`` and, written last, ``layout.json``.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.folders import Folder
from tripmart.llm.execution import (
    skew_safe_join,
    hash_bucket,
    map_chunks,
    map_sorted_groups,
    materialize,
    select_texts,
    write_table,
)
from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.tokenizer import Tokenizer

# Documents are packed in parts of about this much text; only a part's last sequence is padded.
PART_BYTES = 8 << 20
_PARTS_PER_STRIPE = 4096
_SEQUENCES_SCHEMA = (
    "part long, number long, n_tokens int, doc_ids array<long>, tokens binary"
)
_INDEX_SCHEMA = """slot long, shard long, byte_offset long, sequence_id long, n_tokens int,
    doc_ids array<long>, sha256 string"""


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    vocabulary: str
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)


def write_training_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 4,
) -> DataFrame:
    """Write the shards to a new folder on shared storage and return their index.

    The index has one row per sequence: its slot, shard and byte offset, ``sequence_id`` in packing
    order, unpadded token count, document ids and checksum. Every input row, including duplicates
    and rows with a null id or text, is written in full and followed by the end-of-text token, which
    is also the padding token. The output depends on the rows and ``key``, not on the partitioning.
    Shards are written in ``waves`` batches to limit how much data is shuffled at a time.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = documents.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir.create()

    packed_df = materialize(
        _build_packed_sequences(select_texts(documents), tokenizer, sequence_length)
    )
    tokenizer_metadata = (tokenizer.dtype.str, tokenizer.end_of_text, tokenizer.name)
    layout = ShardLayout(
        packed_df.count(), sequence_length, shard_sequences, *tokenizer_metadata, key
    )
    permutation = FeistelPermutation(layout.sequences, key)
    slot_udf = F.arrow_udf(
        lambda ids: pa.array(permutation.forward(ids.to_numpy())), "long"
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for the filter below.
    assigned_df = _assign_sequence_ids(packed_df).withColumn(
        "slot", slot_udf.asNondeterministic()("sequence_id")
    )
    assigned_df = assigned_df.withColumn("shard", F.expr(f"slot div {shard_sequences}"))

    write_shard = partial(_write_shard, folder=str(output_dir), layout=layout)
    shards_per_wave = math.ceil(layout.shards / waves) or 1
    index_paths = {
        first_shard: f"{output_dir}/index/wave={first_shard}"
        for first_shard in range(0, layout.shards, shards_per_wave)
    }
    for first_shard, index_path in index_paths.items():
        wave_df = assigned_df.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned_df = wave_df.repartitionById(
            shards_per_wave, (F.col("shard") - first_shard).cast("int")
        )
        write_table(
            map_sorted_groups(
                partitioned_df.sortWithinPartitions("slot"),
                ["shard"],
                write_shard,
                _INDEX_SCHEMA,
            ),
            index_path,
        )
    output_dir.write_text("layout.json", json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(*index_paths.values())


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a complete folder's sequences in training order from ``first_slot``, without Spark."""
    fs, path = _resolve_file_system(folder)
    with fs.open_input_file(f"{path}/layout.json") as source:
        layout = ShardLayout(**json.load(source))
    first_shard, slot_offset = divmod(first_slot, layout.shard_sequences)
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as source:
            source.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while content := source.read(layout.stride):
                yield np.frombuffer(content, layout.dtype)


def _build_packed_sequences(
    texts_df: DataFrame, tokenizer: Tokenizer, length: int
) -> DataFrame:
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bucketed_df = texts_df.select(
        "*",
        hash_bucket(math.ceil(total_bytes / PART_BYTES), "doc_id", "text").alias(
            "part"
        ),
        F.xxhash64("text", "doc_id").alias("turn"),
    )
    tokenizer_bc = texts_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(chunk: pa.RecordBatch) -> list:
        return [
            chunk["part"],
            chunk["turn"],
            chunk["doc_id"],
            tokenizer_bc.value.encode(chunk["text"]),
        ]

    encoded_df = map_chunks(
        bucketed_df, encode, "part long, turn long, doc_id long, tokens binary"
    )
    padding = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
    sorted_df = encoded_df.repartition("part").sortWithinPartitions(
        "part", "turn", "doc_id"
    )
    return map_sorted_groups(
        sorted_df,
        ["part"],
        partial(_pack_documents, length=length, padding=padding),
        _SEQUENCES_SCHEMA,
    )


def _pack_documents(
    documents: Iterator[dict], length: int, padding: bytes
) -> Iterator[tuple]:
    stride = length * len(padding)
    buffer = bytearray()
    doc_ids = []
    sequence_number = 0
    for document in documents:
        buffer += document["tokens"]
        doc_ids.append(document["doc_id"])
        while len(buffer) >= stride:
            yield document["part"], sequence_number, length, doc_ids, bytes(
                buffer[:stride]
            )
            del buffer[:stride]
            doc_ids = doc_ids[-1:] if buffer else []
            sequence_number = sequence_number + 1
    if n_tokens := len(buffer) // len(padding):
        padded = bytes(buffer) + padding * (length - n_tokens)
        yield document["part"], sequence_number, n_tokens, doc_ids, padded


def _assign_sequence_ids(packed_df: DataFrame) -> DataFrame:
    """Add a contiguous ``sequence_id`` from prefix sums of part sizes within and across stripes."""
    part_size = F.col("count")
    parts_df = packed_df.groupBy("part").count()
    parts_df = parts_df.withColumn("stripe", F.expr(f"part div {_PARTS_PER_STRIPE}"))
    stripes_df = parts_df.groupBy("stripe").agg(F.sum(part_size).alias("count"))
    stripe_offsets_df = stripes_df.selectExpr(
        "stripe", "sum(count) OVER (ORDER BY stripe) - count AS n"
    )
    offset_in_stripe = (
        F.sum(part_size).over(Window.partitionBy("stripe").orderBy("part")) - part_size
    )
    part_offsets_df = parts_df.join(stripe_offsets_df, "stripe").select(
        "part", (F.col("n") + offset_in_stripe).alias("first")
    )
    joined_df = skew_safe_join(
        packed_df, materialize(part_offsets_df), "part", "number"
    )
    return joined_df.withColumn("sequence_id", F.col("first") + F.col("number"))


def _write_shard(
    sequences: Iterator[dict], folder: str, layout: ShardLayout
) -> Iterator[tuple]:
    """Write a shard to a hidden temporary file, then rename it. Task retries are idempotent."""
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
        for row in sequences:
            location = row["slot"], row["shard"], sink.tell()
            sink.write(row["tokens"])
            checksum = hashlib.sha256(row["tokens"]).hexdigest()
            yield *location, row["sequence_id"], row["n_tokens"], row[
                "doc_ids"
            ], checksum
    fs.move(temp_path, f"{path}/{_shard_name(row['shard'])}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    uri = (
        f"file:{folder}"
        if folder.startswith("/")
        else folder.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))

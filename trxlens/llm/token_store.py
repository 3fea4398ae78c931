"""A tokenised corpus on disk: documents in ascending id order, one wavelet-matrix file per shard, and a manifest.

Tasks write files under names of their own and report them as rows; only the
rows of tasks that Spark commits reach the manifest, so a retried task leaves
at most an unused file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from trxlens.llm.arrow_rows import document_rows, map_batches, slices
from trxlens.llm.token_ids import END_ID, ID_TYPE, encoder
from trxlens.llm.wavelet import WaveletShard, write_shard
from trxlens.session import cut_lineage, fresh_path

_END = np.array([END_ID], ID_TYPE).tobytes()


def write_token_store(documents: DataFrame, tokenizer: str, shard_tokens: int = 4_000_000) -> DataFrame:
    """Encode every text, append the end id and write wavelet shards; returns the manifest, one row per file.

    ``documents`` needs ``doc_id`` and ``text``; a NULL text counts as empty, a
    NULL id sorts first, and rows that share an id follow each other in text
    order. A file closes once it holds ``shard_tokens`` ids, so a document is
    never cut and a task holds one shard in memory. Manifest: ``part`` and
    ``file_no`` (their order is the order of the documents), ``path``,
    ``n_documents``, ``n_tokens``, ``n_bytes``.
    """
    folder = fresh_path(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, encode, file_no = TaskContext.get().partitionId(), encoder(tokenizer).encode, 0
        ids, names, lengths, held = [], [], [], 0

        def close() -> dict:
            store, place = fs.FileSystem.from_uri(folder)
            store.create_dir(place)
            path = f"{folder}/{part:06d}-{file_no:04d}-{uuid.uuid4().hex[:8]}.wvm"
            table = pa.table({"doc_id": pa.array(names, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
            n_bytes = write_shard(path, np.frombuffer(b"".join(ids), ID_TYPE), table)
            return {"part": [part], "file_no": [file_no], "path": [path], "n_documents": [len(names)], "n_tokens": [held], "n_bytes": [n_bytes]}

        for batch in slices(batches, "text"):
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = encode(text) + _END
                ids.append(found)
                names.append(name)
                lengths.append(len(found) // ID_TYPE.itemsize)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield close()
                    ids, names, lengths, held, file_no = [], [], [], 0, file_no + 1
        if names:
            yield close()

    ordered = document_rows(documents, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part int, file_no int, path string, n_documents long, n_tokens long, n_bytes long"
    return cut_lineage(map_batches(ordered, write, schema))


def stored_documents(manifest: DataFrame) -> DataFrame:
    """Read the files back: per document its id, first position in the corpus, length and checksum of its ids."""
    order = Window.orderBy("part", "file_no")  # one row per file
    files = manifest.select("path", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"))
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), files.sparkSession.sparkContext.defaultParallelism)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = WaveletShard(path)
                table, tokens = shard.documents(), shard.tokens().astype(ID_TYPE)
                lengths = table["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(ends - lengths, ends)]
                yield {"doc_id": table["doc_id"].combine_chunks(), "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums}

    return map_batches(files.repartition(tasks), read, "doc_id long, start long, n_tokens long, ids_crc32 long")

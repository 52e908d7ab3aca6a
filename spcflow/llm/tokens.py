"""Token-id files: flat unsigned integers with 64-bit document offsets.

``write_token_files`` encodes documents in ascending doc_id order into one pair of
files per partition:

- ``NAME.ids``: the token ids of all its documents, little-endian, 16 bits wide where the
  vocabulary allows it and 32 bits otherwise; each document ends with the end id;
- ``NAME.docs``: little-endian 64-bit integers: n, n document ids, n + 1 offsets into the ids.

A partition's place in the whole sequence is the prefix sum of the sizes before it.
The files are read through memory maps, a document at a time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.llm.worker import AttemptFile, bound_batches, shared_file, worker_state
from spcflow.session import materialize, run_folder

# Stands for a NULL doc_id in the files.
NO_ID = np.iinfo(np.int64).min
# Pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 600_000


class Pieces(dict):
    """Token ids by piece of text. Frequent pieces stay: when one half is full, it takes the
    place of the other, and what is used again moves back."""

    def __init__(self, encode: Callable[[bytes], bytes], limit: int = REMEMBERED_PIECES):
        self.encode, self.half, self.older = encode, limit // 2, {}

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        self[piece] = ids = self.encode(piece) if ids is None else ids
        return ids


class PieceEncoder:
    """Encodes texts piece by piece, where pieces are what stands between ASCII white space.

    Only for tokenizers that lower-case, drop white space and never join tokens across it or
    between a letter and a full stop or comma. A piece takes the tokenizer's own steps
    (normalise, split, encode), and a plain word only the last.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.normalize, self.split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = self.tokenizer.model.tokenize
        self.special = [t.content.encode("utf-8") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Pieces(self.encode_piece)

    def encode_piece(self, piece: bytes) -> bytes:
        if piece.isalpha() and piece.islower():
            return self.packed([t.id for t in self.tokenize(piece.decode("ascii"))])
        if piece[-1:] in (b",", b".") and piece[:-1].isalpha():
            return self.known[piece[:-1]] + self.known[piece[-1:]]
        text = piece.decode("utf-8")
        if any(s in piece for s in self.special):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.packed([t.id for part, _ in self.split(self.normalize(text)) for t in self.tokenize(part)])

    def packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian integers; a NULL text has none."""
        return [b"".join(map(self.known.__getitem__, self.folded(text).split())) if text else b"" for text in texts]

    def folded(self, text: str) -> bytes:
        """The text in UTF-8, in lower case where that can't change what the tokenizer sees: not
        with combining marks (they begin with CC or CD) or special tokens."""
        data = text.encode("utf-8")
        if b"\xcc" in data or b"\xcd" in data or any(s in data or s in data.lower() for s in self.special):
            return data
        return data.lower()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Write the token files of all documents and return a row per file: shard, path, width
    (bytes of an id), n_docs, n_tokens and base, the number of ids in all files before it.

    Rows with equal doc_id stay apart and follow each other; NULL ids come first. Empty
    and NULL texts hold only the end id. An empty table gives no files.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_state(f"tokenizer {tokenizer}", lambda: PieceEncoder(tokenizer))
        shard, file = TaskContext.get().partitionId(), None
        end, ids, sizes = np.array([end_id], encoder.dtype).tobytes(), [], [0]
        path = f"{folder}/part-{shard:06d}"
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                file = file or AttemptFile(f"{path}.ids")
                ids.extend(part["doc_id"])
                for data in encoder.encode(list(part["text"])):
                    file.write(data + end)
                    sizes.append(len(data) // encoder.dtype.itemsize + 1)
        if file:
            file.commit()
            offsets = np.cumsum(sizes, dtype="<i8")
            index = AttemptFile(f"{path}.docs")
            index.write(np.concatenate([[len(ids)], ids, offsets]).astype("<i8").tobytes())
            index.commit()
            yield pd.DataFrame({"shard": [shard], "path": [path], "width": [encoder.dtype.itemsize],
                                "n_docs": [len(ids)], "n_tokens": [int(offsets[-1])]})

    ordered = documents.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "text") \
        .withColumn("tie", F.xxhash64("text")).repartitionByRange(partitions, "doc_id", "tie") \
        .sortWithinPartitions("doc_id", "tie").drop("tie")
    files = materialize(ordered.mapInPandas(write, "shard long, path string, width int, n_docs long, n_tokens long"),
                        "token-files")
    # One row per file: the prefix sum needs no partitioning.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: per document doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and ids_crc32 of its ids as little-endian 32-bit integers."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame.itertuples():
                system, path = shared_file(file.path)
                with system.open_input_file(f"{path}.docs") as index:
                    table = np.frombuffer(index.read_buffer(), "<i8")
                n = int(table[0])
                ids, offsets = table[1:n + 1], table[n + 1:]
                with system.open_input_file(f"{path}.ids") as data:
                    sums = [zlib.crc32(np.frombuffer(data.read_at(int(b - a) * file.width, int(a) * file.width),
                                                     f"<u{file.width}").astype("<u4").tobytes())
                            for a, b in zip(offsets[:-1], offsets[1:])]
                yield pd.DataFrame({"doc_id": pd.array(np.where(ids == NO_ID, 0, ids), "Int64"),
                                    "start": offsets[:-1] + file.base, "n_tokens": np.diff(offsets),
                                    "ids_crc32": sums}).assign(
                                        doc_id=lambda d, missing=ids == NO_ID: d["doc_id"].mask(missing))

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(spread).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token files in the shared folder and read them back.
    ``tokenizer`` is a tokenizer file, by default the word-level one in ``TOKENIZER_DIR``."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write token files into a fresh shared folder and return what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(documents, run_folder(documents.sparkSession, "tokens"), tokenizer))

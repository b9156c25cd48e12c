"""Token ids of a corpus in Arrow files that allow random access.

A file is an Arrow IPC file of equal-length sequences. Each row holds

* ``ids``: a fixed-size list of token ids, in the smallest unsigned type that
  holds the vocabulary,
* ``mask``: a fixed-size list of booleans, false where the last sequence of a
  file is padded,
* ``documents``: the documents that start in this sequence, each with its
  ``doc_id``, ``start`` (ids before it in the file) and ``length``.

All record batches but a file's last have the same number of rows, so
sequence ``i`` of a memory-mapped file is row ``i % rows`` of batch
``i // rows``, without reading or copying anything else. Documents follow each
other in ascending ``doc_id`` order, over the files in order of their names,
and none is split between files.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from pinglake.llm.tables import setting, written
from pinglake.llm.workers import ship_package
from pinglake.session import fresh_dir

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256
#: A file is closed after the document that takes it past so many ids.
FILE_IDS = 16_000_000
#: Words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Words encoded in one call. The library's results take far more memory than their ids.
WORDS_AT_ONCE = 5_000
#: Bytes of texts that Spark hands to a worker at once. Its own batches of 10,000 long texts take
#: their size several times over, on both sides.
BATCH_BYTES = 2_000_000

#: Where a space touches other white space, pieces depend on their neighbours.
SPACED_OUT = r"\x00| [\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}] "


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, but each word only once.

    The tokenizer must be a byte-level BPE that cuts texts into words with a
    leading space, runs of punctuation and so on before it merges bytes. Such
    a cut always lies before a single space between two other characters, so
    the pieces between these places can be encoded by themselves. Texts that
    hold the name of a special token are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        special = (re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = "|".join([SPACED_OUT, *special])
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        """Start with the empty word only. Known words and their ids are two Arrow arrays, a tenth the size of a dict."""
        self.words, self.ids = pa.array([""]), self._lists([b""])

    def _encode(self, texts: list[str]) -> list[bytes]:
        calls = (self.tokenizer.encode_batch_fast(texts[i:i + WORDS_AT_ONCE], add_special_tokens=False)
                 for i in range(0, len(texts), WORDS_AT_ONCE))
        return [array(self.id_type.char, e.ids).tobytes() for encoded in calls for e in encoded]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that start with their only white space. Laid end to end they are one text, in
        which each token with a leading space opens the next word."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            encoded, = self.tokenizer.encode_batch_fast(["".join(words[i:i + WORDS_AT_ONCE])], add_special_tokens=False)
            ids = np.array(encoded.ids, self.id_type)
            starts = (np.flatnonzero(self.opens_word[ids]) * self.id_type.itemsize).tolist()
            joined = ids.tobytes()
            yield from (joined[start:end] for start, end in zip(starts, [*starts[1:], len(joined)]))

    def _places(self, parts: pa.StringArray) -> np.ndarray:
        """Where each of these different words is among the known ones. New ones are encoded and added."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        found = pc.index_in(parts, value_set=self.words)
        is_new = found.is_null()
        added = parts.filter(is_new)
        new = added.to_pylist()
        words = [part for part in new if part[0] == " " and not part[-1].isspace()]
        others = list(set(new).difference(words))
        ids = dict(zip(words, self._encode_words(words), strict=True)) | dict(zip(others, self._encode(others)))
        places = pc.fill_null(found, 0).to_numpy().copy()
        places[is_new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, added])
        self.ids = pa.concat_arrays([self.ids, self._lists([ids[part] for part in new])])
        return places

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.LargeListArray:
        """Ids of pieces; commas and full stops after a letter are encoded apart, so that the word is found again."""
        trimmed = pc.utf8_rtrim(pieces, ".,")
        marked = pc.less(pc.binary_length(trimmed), pc.binary_length(pieces))
        pairs = [(word, piece[len(word):]) if word[-1:].isalpha() else (piece, "")
                 for word, piece in zip(trimmed.filter(marked).to_pylist(), pieces.filter(marked).to_pylist())]
        words = pc.replace_with_mask(pieces, marked, pa.array([word for word, _ in pairs], pa.string()))
        rests = pc.replace_with_mask(pa.repeat("", len(pieces)), marked, pa.array([rest for _, rest in pairs], pa.string()))
        parts = pa.concat_arrays([words, rests]).dictionary_encode()
        places = self._places(parts.dictionary)[parts.indices.to_numpy()]
        ids = self.ids.take(pa.array(places.reshape(2, -1).T.ravel()))
        return pa.LargeListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::2]), ids.values)

    def _lists(self, encoded: list[bytes]) -> pa.LargeListArray:
        ends = np.cumsum([0, *map(len, encoded)]) // self.id_type.itemsize
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), self.id_type)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        whole = pc.match_substring_regex(texts, self.whole)
        cut = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(whole)), " ", "\0 "), "\0")
        pieces = cut.flatten().dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.string())).take(pieces.indices)
        piece_ends = ids.offsets.to_numpy()
        text_ends = piece_ends[np.asarray(cut.offsets)]
        by_text = pa.LargeListArray.from_arrays(pa.array(text_ends), ids.values)
        if pc.any(whole).as_py():
            others = self._lists(self._encode(texts.filter(whole).to_pylist()))
            places = np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
            by_text = pa.concat_arrays([by_text, others]).take(pa.array(places))
        return by_text.flatten().to_numpy(), np.diff(by_text.offsets.to_numpy())


@lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """A worker's encoder, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return TextEncoder(tokenizer_path)


def file_schema(id_type: np.dtype, length: int) -> pa.Schema:
    document = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(document))])


def sequence_batches(parts: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], id_type: np.dtype) -> Iterator[pa.RecordBatch]:
    """Cut consecutive documents, given in parts of their ``doc_id``, lengths and
    ids, into record batches of sequences. Only ids that don't fill a batch yet are kept."""
    schema, full = file_schema(id_type, SEQUENCE_LENGTH), BATCH_SEQUENCES * SEQUENCE_LENGTH
    document = schema.field("documents").type.value_type
    written_ids, ids, documents = 0, np.empty(0, id_type), pa.array([], document)

    def batch(taken: np.ndarray) -> pa.RecordBatch:
        rows = -(-len(taken) // SEQUENCE_LENGTH)
        padded = np.zeros(rows * SEQUENCE_LENGTH, id_type)
        padded[:len(taken)] = taken
        edges = written_ids + np.arange(rows + 1) * SEQUENCE_LENGTH
        first = np.searchsorted(documents.field("start").to_numpy(), edges).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), SEQUENCE_LENGTH),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(taken)), SEQUENCE_LENGTH),
            pa.ListArray.from_arrays(pa.array(first), documents.slice(0, first[-1]))], schema=schema)

    for doc_ids, lengths, more in parts:
        starts = written_ids + len(ids) + np.cumsum(lengths) - lengths
        documents = pa.concat_arrays([documents, pa.StructArray.from_arrays(
            [doc_ids, pa.array(starts), pa.array(lengths)], fields=list(document))])
        ids = np.concatenate([ids, more])
        while len(ids) >= full:
            filled = batch(ids[:full])
            yield filled
            written_ids, ids, documents = written_ids + full, ids[full:], documents.slice(len(filled["documents"].flatten()))
    if len(ids):
        yield batch(ids)


def write_file(folder: str, name: str, attempt: int, batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> int:
    """Write one file and return how many ids it has. It appears under its name
    once it is complete, so an attempt that fails or runs twice does no harm."""
    system, folder = fs.FileSystem.from_uri(plain_path(folder))
    system.create_dir(folder)
    draft, n_ids = f"{folder}/.{name}.{attempt}", 0
    with system.open_output_stream(draft) as sink:
        with pa.ipc.new_file(sink, schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
                n_ids += batch["mask"].flatten().true_count
    system.move(draft, f"{folder}/{name}.arrow")
    return n_ids


def plain_path(path: str) -> str:
    """A local path without its scheme; any other as it is."""
    return re.sub("^file:/+", "/", path)


def slices(batch: pa.RecordBatch, text_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass so many bytes, for even memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // text_bytes, prepend=0)) if len(ends) else []
    edges = [0, *(int(cut) for cut in cuts if cut), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text (a null one is empty), end each document with
    ``end_id`` and write the files to ``folder``, a path that all executors
    reach. Returns the files' names and sizes.

    Rows that share a ``doc_id`` are written in the order of their texts, and
    rows without one come first.
    """
    def encoded(batches: Iterator[pa.RecordBatch], encoder: TextEncoder) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            ids, lengths = encoder(pc.fill_null(batch["text"], ""))
            yield batch["doc_id"], lengths + 1, np.insert(ids, np.cumsum(lengths), np.array(end_id, ids.dtype))

    def of_one_file(parts: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        size = 0
        for part in parts:
            yield part
            size += len(part[2])
            if size > FILE_IDS:
                break

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer_path), TaskContext.get()
        parts = encoded(batches, encoder)
        for number, part in enumerate(parts):
            name = f"tokens-{task.partitionId():06d}-{number:06d}"
            sequences = sequence_batches(of_one_file(chain([part], parts)), encoder.id_type)
            size = write_file(folder, name, task.taskAttemptId(), sequences, file_schema(encoder.id_type, SEQUENCE_LENGTH))
            yield pa.RecordBatch.from_pydict({"file": [name], "n_ids": [size]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        return written(ordered.mapInArrow(write, "file string, n_ids long"), "token-manifest")


def file_documents(path: str) -> tuple[pa.Array, list[int]]:
    """The documents of a file, and a checksum of each one's ids as little-endian
    32-bit integers. One record batch is read at a time."""
    system, place = fs.FileSystem.from_uri(plain_path(path))
    documents, sums, before, checksum, left = [], [], 0, 0, 0
    with system.open_input_file(place) as source, pa.ipc.open_file(source) as file:
        for batch in map(file.get_batch, range(file.num_record_batches)):
            ids = batch["ids"].flatten().to_numpy().astype("<u4")
            documents.append(batch["documents"].flatten())
            _, starts, lengths = documents[-1].flatten()
            unfinished = [(before, left, checksum)] if left else []
            for start, length, checksum in chain(unfinished, zip(starts.to_pylist(), lengths.to_pylist(), repeat(0))):
                piece = ids[start - before:start - before + length]
                checksum, left = zlib.crc32(piece, checksum), length - len(piece)
                if not left:
                    sums.append(checksum)
            before += len(ids)
    return pa.concat_arrays(documents), sums


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: its ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, a checksum of its ids
    as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            documents, sums = file_documents(path)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(sums), pa.string()), *documents.flatten(), pa.array(sums, pa.int64())],
                ["file", "doc_id", "file_start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").load(folder).select("path")
    found = written(files.mapInArrow(read, "file string, doc_id long, file_start long, n_tokens long, ids_crc32 long"),
                    "token-documents")
    # One row for each file of some million ids meets here.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = (found.groupBy("file").agg(F.sum("n_tokens").alias("file_ids"))
             .select("file", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("base")))
    return found.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write a corpus as token files in the shared folder and read it back."""
    ship_package(docs.sparkSession)
    folder = fresh_dir(docs.sparkSession, "tokens")
    if write_token_files(docs, folder, tokenizer_path).isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_documents(docs.sparkSession, folder)

"""Tokenized documents in compressed files of token ids.

A file is a run of blocks. Each block has an index of the documents it holds and their ids, coded by
:mod:`pixelfold.llm.id_coder`; a long document continues in the next block. Files follow each other in
ascending order of ``doc_id``, so the ids of all files form one line.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.arrow_words import portions, split_words
from pixelfold.llm.common import saved, table
from pixelfold.llm.id_coder import BLOCK_IDS, decode, encode
from pixelfold.llm.warc import opened
from pixelfold.llm.word_codes import splits_at_spaces
from pixelfold.session import arrow_map, fresh_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TEXTS_PER_CALL = 64
WORDS_PER_CALL = 4096
#: Words whose ids a task keeps, about 200 bytes each, and bytes of text that it takes apart at a time.
KNOWN_WORDS = 1 << 19
PORTION_BYTES = 4 << 20
#: doc_id, whether it is null, ids in this block, whether the document ends here
ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "u1"), ("ids", "<u4"), ("ends", "u1")])
SIZES = struct.Struct("<4sIII")
MAGIC = b"TID2"

FILES = "file string, place long, ids long, bytes long"
DOCS = "place long, doc_id long, start long, n_tokens long, ids binary"


def block_bytes(entries: list[tuple], ids: list[np.ndarray]) -> bytes:
    """Sizes and checksum of the index, the index, the coded ids."""
    index = np.array(entries, ENTRY).tobytes()
    coded = encode(np.concatenate(ids))
    return SIZES.pack(MAGIC, len(index), len(coded), zlib.crc32(index)) + index + coded


def tokenized(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The ids of each text. A tokenizer that encodes words apart from each other meets a word once and not at every use."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.no_padding()
    model.no_truncation()
    apart, known = splits_at_spaces(model), {}
    for batch in batches:
        for part in portions(batch, most=PORTION_BYTES):
            doc_ids = part["doc_id"].to_pylist()
            if apart:
                starts, words = split_words(part["text"])
                yield from zip(doc_ids, ids_by_word(model, known, starts, words.dictionary_encode(), end_id))
                continue
            for start in range(0, part.num_rows, TEXTS_PER_CALL):
                texts = [t or "" for t in part["text"].slice(start, TEXTS_PER_CALL).to_pylist()]
                for doc_id, found in zip(doc_ids[start:], model.encode_batch(texts, add_special_tokens=False)):
                    yield doc_id, np.array(found.ids + [end_id], np.int64)


def ids_by_word(model, known: dict[str, list[int]], starts: np.ndarray, words: pa.DictionaryArray, end_id: int) -> Iterator[np.ndarray]:
    """The ids of texts given as words, each text from one of ``starts`` to the next. ``known`` keeps words for later calls."""
    distinct = words.dictionary.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    unseen = [w for w in distinct if w not in known]
    for i in range(0, len(unseen), WORDS_PER_CALL):
        some = unseen[i : i + WORDS_PER_CALL]
        known.update(zip(some, (e.ids for e in model.encode_batch_fast(some, add_special_tokens=False))))
    found = [known[w] for w in distinct]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    pool = np.fromiter(chain.from_iterable(found), np.int64, lengths.sum())
    begins, which = np.cumsum(lengths) - lengths, words.indices.to_numpy(zero_copy_only=False)
    after = np.concatenate(([0], np.cumsum(lengths[which])))
    ids = pool[np.repeat(begins[which] - after[:-1], lengths[which]) + np.arange(after[-1])]
    for a, b in zip(after[starts[:-1]], after[starts[1:]]):
        yield np.append(ids[a:b], end_id)


def file_writer(folder: str, tokenizer: str, end_id: int):
    """Writes a task's documents to one file. Its name is new for every attempt, so what a lost attempt
    leaves behind is never listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out = f"{folder}/{uuid.uuid4().hex}.tids", None
        entries, held, room, total, size = [], [], BLOCK_IDS, 0, 0
        for doc_id, ids in tokenized(batches, tokenizer, end_id):
            if out is None:
                store, path = opened(uri)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path, compression=None)
            total += len(ids)
            while len(ids):
                part, ids = ids[:room], ids[room:]
                entries.append((doc_id or 0, doc_id is None, len(part), not len(ids)))
                held.append(part)
                room -= len(part)
                if not room:
                    size += out.write(block_bytes(entries, held))
                    entries, held, room = [], [], BLOCK_IDS
        if entries:
            size += out.write(block_bytes(entries, held))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [uri], "place": [TaskContext.get().partitionId()], "ids": [total], "bytes": [size]},
                pa.schema([("file", pa.string()), ("place", pa.int64()), ("ids", pa.int64()), ("bytes", pa.int64())]),
            )

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Writes ``doc_id, text`` below ``folder`` and returns the list of files.

    A null text counts as empty, and every document ends with ``end_id``. Documents without an id come
    first; repeated rows are written as often as they appear.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(arrow_map(rows, file_writer(folder, tokenizer, end_id), FILES), "token-files")


def file_documents(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order. A damaged or shortened file is an error."""
    store, path = opened(uri)
    parts: list[np.ndarray] = []
    with store.open_input_stream(path, compression=None) as file:
        while head := file.read(SIZES.size):
            magic, index_bytes, id_bytes, checksum = SIZES.unpack(head)
            index, coded = file.read(index_bytes), file.read(id_bytes)
            if magic != MAGIC or zlib.crc32(index) != checksum or len(coded) < id_bytes:
                raise ValueError(f"{uri} is damaged")
            ids, at = decode(coded), 0
            for doc_id, no_id, n, ends in np.frombuffer(index, ENTRY).tolist():
                parts.append(ids[at : at + n])
                at += n
                if ends:
                    yield None if no_id else doc_id, np.concatenate(parts)
                    parts = []
    if parts:
        raise ValueError(f"{uri} breaks off inside a document")


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("place", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        for job in batch.to_pylist():
            rows, start, held = [], job["start"], 0
            for doc_id, ids in file_documents(job["file"]):
                rows.append({"place": job["place"], "doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids.astype("<u4").tobytes()})
                start, held = start + len(ids), held + len(ids)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document: ``start`` counts the ids of all documents
    before it, ``ids`` are little-endian unsigned 32-bit integers. One task reads one file."""
    # One row per file: the list that a reader of the folder would go through.
    listed, start, jobs = files.orderBy("place").collect(), 0, []
    for f in listed:
        jobs.append((f["file"], f["place"], start))
        start += f["ids"]
    jobs = files.sparkSession.createDataFrame(jobs, "file string, place long, start long").repartition(max(1, len(jobs)))
    return arrow_map(jobs, read_files, DOCS).drop("place")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Tokenizes documents, writes them to files and describes what the files hold: ``doc_id, start,
    n_tokens, ids_crc32``."""
    files = write_token_files(docs, fresh_dir(docs.sparkSession, "token-files"), tokenizer_file())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return stored_tokens(table(spark, folder, "documents"))

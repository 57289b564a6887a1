"""Byte-pair encoding and decoding of whole texts with a lexicon of frequent words.

The tokenizers handled here split texts at white space first, so a text's ids are those of its words in turn.
The corpus's frequent words are encoded once and compiled into an automaton (:mod:`pixelfold.llm.lexicon`),
which all tasks of a machine map into memory. All other words are merged pair by pair with the tokenizer.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.arrow_words import joined, portions, split_words, word_bytes
from pixelfold.llm.common import saved, table
from pixelfold.llm.lexicon import Lexicon, compiled
from pixelfold.llm.warc import opened
from pixelfold.session import arrow_map, fresh_dir

TOKENIZER = "word_bpe_49k.json"
#: Most words of a lexicon, and the most bytes of one of them.
LEXICON_WORDS = 1 << 17
WORD_BYTES = 48
#: Words that are merged per call.
MERGED_AT_ONCE = 4096
#: Classes of word counts for each doubling.
STEPS = 8


def splits_at_spaces(model) -> bool:
    """Whether a text's ids are those of its words in turn."""
    apart = [model.encode(t, add_special_tokens=False).ids for t in ("one", "two", "one \n two ")]
    return apart[0] + apart[1] == apart[2]


def load_tokenizer(json: str):
    """The tokenizer, if it encodes texts word by word and decodes ids to tokens with spaces between."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(json)
    model.no_padding()
    model.no_truncation()
    if model.decoder is not None or not splits_at_spaces(model):
        raise ValueError("the tokenizer must encode words apart from each other and have no decoder of its own")
    return model


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch):
            _, words = split_words(part["text"])
            counts = words.filter(pc.less_equal(pc.binary_length(words), WORD_BYTES)).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> DataFrame:
    """``word, n`` of the words that occur most often in all texts: at most ``most``, and those that occur as
    often as each other (within a twelfth) all or none."""
    counts = arrow_map(docs.select("text"), count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts.where("n > 1").withColumn("step", F.floor(F.log2("n") * STEPS)), "word-counts")
    # At most 512 rows: how many words there are of each order of frequency.
    room, least = most, None
    for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return counts.where(F.col("step") >= F.lit(least)).select("word", "n")


def share_lexicon(words: DataFrame, tokenizer: str) -> str:
    """Encodes and compiles the words, and has Spark hand the file to every executor. Returns its name."""
    spark = words.sparkSession
    listed = [r.word for r in words.select("word").collect()]  # at most LEXICON_WORDS short words
    found = load_tokenizer(tokenizer).encode_batch(listed, add_special_tokens=False)
    uri = f"{fresh_dir(spark, 'lexicon')}/{uuid.uuid4().hex}.lexicon"
    store, path = opened(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        out.write(compiled({w.encode(): e.ids for w, e in zip(listed, found)}))
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def word_encoder(tokenizer: str, lexicon: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_tokenizer(tokenizer), Lexicon(SparkFiles.get(lexicon))
        for batch in batches:
            for part in portions(batch):
                starts, words = split_words(part["text"])
                coded = words.dictionary_encode()
                ids, ends = word_ids(coded.dictionary, model, known)
                which = coded.indices.to_numpy(zero_copy_only=False)
                lengths = np.diff(ends)[which]
                after = np.concatenate(([0], np.cumsum(lengths)))
                text_ids = ids[np.repeat(ends[which] - after[:-1], lengths) + np.arange(after[-1])]
                cuts = pa.array(after[starts] * 4, pa.int32()).buffers()[1]
                column = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, cuts, pa.py_buffer(text_ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], column], ["doc_id", "ids"])

    return run


def word_ids(words: pa.StringArray, model, known: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of distinct words in one array, and where each word's start, with the end of the last."""
    places = known.places(*word_bytes(words))
    listed, unseen = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
    begins, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    begins[listed] = known.ends[places[listed]]
    lengths[listed] = known.ends[places[listed] + 1] - begins[listed]
    merged, size = [np.asarray(known.ids)], len(known.ids)
    for i in range(0, len(unseen), MERGED_AT_ONCE):
        some = unseen[i : i + MERGED_AT_ONCE]
        found = [e.ids for e in model.encode_batch(words.take(pa.array(some)).to_pylist(), add_special_tokens=False)]
        lengths[some] = [len(f) for f in found]
        begins[some] = size + np.cumsum(lengths[some]) - lengths[some]
        merged.append(np.fromiter((x for f in found for x in f), np.uint32, lengths[some].sum()))
        size += len(merged[-1])
    pool, ends = np.concatenate(merged), np.concatenate(([0], np.cumsum(lengths)))
    return pool[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])], ends


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, ids`` for every row: the ids of the whole text as little-endian unsigned 32-bit integers.

    A null or empty text, or one of white space only, has no ids. Repeated rows are encoded as often as they
    appear; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    lexicon = share_lexicon(frequent_words(docs, lexicon_words), tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return arrow_map(rows, word_encoder(tokenizer, lexicon), "doc_id long, ids binary")


def token_joiner(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(tokenizer)
        tokens = pa.array([model.id_to_token(i) for i in range(1 + max(model.get_vocab(with_added_tokens=True).values()))])
        exists = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
        for batch in batches:
            for part in portions(batch, "ids", PORTION_BYTES_OF_IDS):
                data, at = word_bytes(pc.fill_null(part["ids"], b""))
                ids = np.minimum(data[at[0] : at[-1]].view("<u4"), len(tokens))
                known = exists[ids]
                starts = np.concatenate(([0], np.cumsum(known)))[(at - at[0]) // 4]
                texts = joined(tokens.take(pa.array(ids[known])), starts)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return run


PORTION_BYTES_OF_IDS = 4 << 20


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``text`` to ``doc_id, ids``: the tokens, special ones included, with single spaces between them.
    Ids that the tokenizer doesn't have are skipped; null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    return arrow_map(encoded.select("doc_id", "ids"), token_joiner(tokenizer), "doc_id long, ids binary, text string")


def text_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes it again: number and digest of its ids, digest of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = decode_ids(encode_texts(table(spark, folder, "documents"), tokenizer), tokenizer)
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Token ids of documents in compact binary files, in the order of their ids.

A file is a row of sections. Each holds whole documents: their ids, where each one ends, and
all their token ids in 64-bit words. A word's top four bits say how many token ids share its
other 60 bits, from 60 ids of one bit to one of 60 bits; larger numbers lie in a table of
their own, and a word says where. No word crosses the border of a block of ``BLOCK`` ids, and a
section lists the first word of each block, so a reader unpacks any stretch of ids at once,
without the words before it.

Section, little-endian: eight 64-bit numbers (magic, file number, documents, ids, words, blocks,
large numbers, 0), then document ids (int64), ends (int64), words (uint64), large numbers (uint64),
first words of blocks (int64), and a closing mark of eight bytes.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from relkit.llm.shingles import in_pieces
from relkit.sources.workspace import job_folder, materialized

BLOCK = 256
#: How many ids a word holds, by selector; selector 0 names an entry of the table of large numbers.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
_BITS = np.array([60, 60, *(60 // int(c) for c in COUNTS[2:])], np.uint64)
_PAYLOAD = np.uint64(60)
_MAGIC = int.from_bytes(b"token-8b", "little")
_END = "-ids-end"
_HEADER = 8
NO_ID = -(1 << 63)  # stands for a null document id
#: A worker remembers the ids of so many different words, from task to task, then starts anew.
_KNOWN_WORDS = 600_000
_ENCODERS: dict[str, WordEncoder] = {}


def _most_together(ids: np.ndarray) -> np.ndarray:
    """For every position, how many ids from there on fit into one word; 0 for a large number."""
    fits = np.zeros(len(ids), np.uint8)
    for count, bits in zip(COUNTS[1:], _BITS[1:]):
        np.copyto(fits, count, where=ids < (np.uint64(1) << bits))
    best, window = np.minimum(fits, 1), {1: fits}
    for count in map(int, COUNTS[2:]):  # a window's least comes from two shorter ones
        part, starts = min(c for c in window if 2 * c >= count), max(len(ids) - count + 1, 0)
        window[count] = np.zeros(len(ids), np.uint8)
        np.minimum(window[part][:starts], window[part][count - part:][:starts], out=window[count][:starts])
        np.copyto(best, np.uint8(count), where=window[count] >= count)
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that hold ``ids``, the table of large numbers, and each block's first word."""
    ids = ids.astype(np.uint64, copy=False)
    best = _most_together(ids)
    floor = np.zeros(BLOCK + 1, np.uint8)
    floor[1:] = [max(c for c in COUNTS if c <= room) for room in range(1, BLOCK + 1)]
    at = np.arange(len(ids))
    room = np.minimum(BLOCK - at % BLOCK, len(ids) - at)
    takes = floor[np.minimum(np.maximum(best, 1), room)]
    starts_word = np.zeros(len(ids), bool)
    blocks = np.arange(0, len(ids), BLOCK)
    walking, ends = blocks, np.minimum(blocks + BLOCK, len(ids))
    while len(walking):  # one step in all blocks at a time
        starts_word[walking] = True
        walking = walking + takes[walking]
        go_on = walking < ends
        walking, ends = walking[go_on], ends[go_on]
    starts = np.flatnonzero(starts_word)
    counts, large = takes[starts], best[starts] == 0
    words = np.zeros(len(starts), np.uint64)
    for selector in range(1, len(COUNTS)):
        mine = np.flatnonzero((counts == COUNTS[selector]) & ~large)
        word = np.full(len(mine), np.uint64(selector) << _PAYLOAD)
        for k in range(int(COUNTS[selector])):
            word |= ids[starts[mine] + k] << (np.uint64(k) * _BITS[selector])
        words[mine] = word
    words[large] = np.arange(large.sum(), dtype=np.uint64)
    return words, ids[starts[large]], np.searchsorted(starts, blocks)


def unpack(words: np.ndarray, large: np.ndarray) -> np.ndarray:
    """The ids in ``words``."""
    selectors = (words >> _PAYLOAD).astype(np.uint8)
    counts = COUNTS[selectors].astype(np.int64)
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for selector in range(1, len(COUNTS)):
        mine = np.flatnonzero(selectors == selector)
        mask = (np.uint64(1) << _BITS[selector]) - np.uint64(1)
        for k in range(int(COUNTS[selector])):
            ids[starts[mine] + k] = (words[mine] >> (np.uint64(k) * _BITS[selector])) & mask
    escaped = selectors == 0
    ids[starts[escaped]] = large[words[escaped].astype(np.int64)]
    return ids


class Section:
    """One section of a file: ``doc_ids``, ``ends`` (where each document's ids end) and the ids."""

    def __init__(self, content: bytes | memoryview, at: int = 0):
        head = np.frombuffer(content, np.int64, _HEADER, at)
        if head[0] != _MAGIC:
            raise ValueError(f"no section of token ids at byte {at}")
        self.part, documents, self.n_ids, words, blocks, large = map(int, head[1:7])
        at += 8 * _HEADER
        fields = []
        for count, kind in ((documents, np.int64), (documents, np.int64), (words, np.uint64), (large, np.uint64), (blocks, np.int64)):
            fields.append(np.frombuffer(content, kind, count, at))
            at += 8 * count
        self.doc_ids, self.ends, self._words, self._large, self._blocks = fields
        self.end = at + len(_END)

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids at ``first`` up to ``last``; only the blocks that hold them are unpacked."""
        last = self.n_ids if last is None else min(last, self.n_ids)
        if first >= last:
            return np.zeros(0, np.uint64)
        block, beyond = first // BLOCK, (last - 1) // BLOCK + 1
        stop = self._blocks[beyond] if beyond < len(self._blocks) else len(self._words)
        return unpack(self._words[self._blocks[block]:stop], self._large)[first - block * BLOCK:last - block * BLOCK]


def section(part: int, doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A section without its closing mark."""
    words, large, blocks = pack(ids)
    head = np.array([_MAGIC, part, len(doc_ids), len(ids), len(words), len(blocks), len(large), 0], np.int64)
    return b"".join(a.tobytes() for a in (head, doc_ids.astype(np.int64), ends.astype(np.int64), words, large, blocks.astype(np.int64)))


def sections(content: bytes | memoryview) -> Iterator[Section]:
    """All sections of a file."""
    at = 0
    while at < len(content):
        found = Section(content, at)
        yield found
        at = found.end


class WordEncoder:
    """Encodes whole texts, each distinct word only once.

    Only for a tokenizer that drops white space and never joins a letter or digit with the
    punctuation mark or white space after it: then a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._starts, self._ids = array("q", [0]), array("I")

    def _learn(self, words: list[str]) -> None:
        for word, found in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._known[word] = len(self._known)
            self._ids.extend(found.ids)
            self._starts.append(len(self._ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts in them."""
        apart = pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z0-9])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._known) > _KNOWN_WORDS:
            self._forget()
        self._learn([w for w in words if w not in self._known])
        index = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        starts = np.frombuffer(self._starts, np.int64)
        sizes = np.diff(starts)[index]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = (np.frombuffer(self._ids, np.uint32)[np.repeat(starts[index] - bounds[:-1], sizes) + np.arange(bounds[-1])]
               if bounds[-1] else np.zeros(0, np.uint32))
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        return ids, bounds[np.concatenate([[0], ends]).astype(np.int64)]


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
    bounds = np.concatenate([[0], np.cumsum([len(f.ids) for f in found], dtype=np.int64)])
    return np.fromiter((i for f in found for i in f.ids), np.uint32, int(bounds[-1])), bounds


def _write_sections(tokenizer_json: str, end_id: int, words_apart: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        encoder = _ENCODERS.setdefault(tokenizer_json, WordEncoder(tokenizer)) if words_apart else None
        part = TaskContext.get().partitionId()
        for batch in in_pieces(batches, most_bytes=1 << 23):
            texts = batch.column("text")
            ids, starts = encoder.encode(texts) if encoder else _encode_whole(tokenizer, texts)
            ids = np.insert(ids, starts[1:], end_id)
            ends = starts[1:] + np.arange(1, len(starts))
            doc_ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([section(part, doc_ids, ends, ids)], pa.binary())], ["section"])
    return run


def write_token_ids(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", words_apart: bool = False, file_text_bytes: int = 1 << 28) -> str:
    """Encode every whole text, add ``end_id`` to each, and write the ids to files in ``folder``.

    The files follow each other in ascending order of the documents' ids, and each takes about
    ``file_text_bytes`` of text at most. ``tokenizer_file`` is read here and sent to the tasks.
    ``words_apart`` speeds up tokenizers that fit :class:`WordEncoder`. A null or empty text has
    only its end id, null ids come first, rows with the same id each count. No rows give no ids.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(math.ceil(size / file_text_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.repartitionByRange(files, "id").sortWithinPartitions("id")
     .mapInArrow(_write_sections(Path(tokenizer_file).read_text("utf-8"), end_id, words_apart), "section binary")
     .select(F.col("section").cast("string")).write.option("lineSep", _END).text(folder))
    return folder


def _read_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            before = 0
            for found in sections(content.as_buffer()):
                ids = found.ids().astype("<u4").tobytes()
                starts = np.concatenate([[0], found.ends[:-1]]).astype(np.int64)[:len(found.ends)]
                checks = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), found.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), found.part)),
                     pa.array(found.doc_ids, mask=found.doc_ids == NO_ID), pa.array(starts + before),
                     pa.array(found.ends - starts), pa.array(checks, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])
                before += found.n_ids


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document of the files in ``folder``: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as 32-bit numbers."""
    found = materialized(
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
        .mapInArrow(_read_sections, "part long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-counts")
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (found.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    return (found.join(F.broadcast(sizes), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def encoded_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents, then list what the files hold.

    The vocabulary is that of ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    folder = write_token_ids(
        spark.read.parquet(f"{base_dir}/documents.parquet"), job_folder(spark, "token-ids"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, words_apart=True)
    return read_token_ids(spark, folder)

"""Token-id files: blocks of packed ids that are decoded independently and carry a checksum.

Texts are encoded word by word, and words that a worker has met before are looked up.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from talonario.llm.id_coder import BLOCK_IDS, pack, unpack
from talonario.llm.tables import read, stored

TOGETHER = 2048  # blocks coded side by side
CHARACTERS = 1 << 22  # of texts encoded together
REMEMBERED = 1 << 23  # characters of the words whose ids a worker keeps at hand

_SPACE = "\u0120"  # how byte-level vocabularies write a space

# White space with the word after it. Python takes four separators for white space that are none.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Texts that cannot be cut before every space: one stands within white space or ends it.
_SPACED = r"[\t-\r\x{85}\p{Z}] (?:[\t-\r\x{85}\p{Z}]|\z)|\x00"


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary; no token of one holds white space after another character."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cut, added = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder().values()
    if (tokenizer.normalizer or not isinstance(cut, pre_tokenizers.ByteLevel) or cut.add_prefix_space
            or not cut.use_regex or tokenizer.get_vocab_size() > 1 << 16
            or tokenizer.token_to_id(_SPACE) is None
            or any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content) for t in added)):
        raise ValueError(f"{path} is no plain byte-level vocabulary of at most 65536 tokens")
    return tokenizer


def _cut(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, each with the white space before it.

    With them come the numbers of the texts in the order of their words, and how many words each has.
    """
    whole = pa.array(texts, pa.string())
    spaced = pc.match_substring_regex(whole, _SPACED)
    plain = pc.split_pattern(pc.replace_substring(whole.filter(pc.invert(spaced)), " ", "\0 "), "\0")
    other = [_WORDS.findall(text) for text in whole.filter(spaced).to_pylist()]
    return (pa.concat_arrays([plain.flatten(), pa.array(chain.from_iterable(other), pa.string())]),
            np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable"),
            np.r_[pc.list_value_length(plain).to_numpy(), [*map(len, other)]].astype(np.int64))


class WordEncoder:
    """Encodes whole texts with the tokenizers library, each different word once."""

    def __init__(self, path: str):
        self.model, self.known, self.size = _tokenizer(path), {}, 0
        self.begins = np.zeros(1 << 16, bool)  # ids that begin with a space
        self.begins[[i for token, i in self.model.get_vocab(False).items() if token[0] == _SPACE]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without added special tokens."""
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        words, order, counts = _cut(texts)
        words = words.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in different if word not in self.known])
        ids = pa.array([self.known[word] for word in different], pa.binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[np.r_[0, np.cumsum(counts)]] // 2
        ids = np.frombuffer(ids.buffers()[2] or b"", "<u2")
        found = [ids] * len(texts)
        for text, start, end in zip(order.tolist(), ends.tolist(), ends[1:].tolist()):
            found[text] = ids[start:end]
        return found

    def _learn(self, words: list[str]) -> None:
        """Add words to those known.

        Words with one space, in front, are encoded as lines of many, which are cut at the spaces.
        """
        self.size += sum(map(len, words))
        joined = [w for w in words if w[:1] == " " and w.count(" ") == 1 and not w[-1].isspace()]
        if joined:
            lines = ["".join(joined[i:i + 512]) for i in range(0, len(joined), 512)]
            ids = np.concatenate(self._ids(lines))
            cuts = [*(np.flatnonzero(self.begins[ids]) * 2).tolist(), 2 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(joined, (data[i:j] for i, j in pairwise(cuts)), strict=True))
        other = list(set(words).difference(joined))
        self.known.update(zip(other, (x.tobytes() for x in self._ids(other))))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u2") for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One for all tasks of a worker, so later ones know the words of earlier ones."""
    return WordEncoder(path)


_FILE = ("part int, block int, n_ids int, crc32 long, data binary, doc_ids array<long>, "
         "doc_ends array<int>")


def token_files(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Encode all texts in ascending id order, each followed by ``end_id``, as rows of a file.

    A row is a block: its place (``part``, ``block``), number of ids and checksum, the coded ids,
    and the documents that end in it with the position after their last id. Blocks go on from one
    document to the next. Write the rows as Parquet and read them with ``read_documents``. A null
    or empty text is its end id alone. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, done = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        rest, docs, ends = np.zeros(0, "<u2"), [], []  # ends count from the first id of the task

        def write(ids: np.ndarray) -> pd.DataFrame:
            nonlocal done, docs, ends
            blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
            rows, at = [], 0
            for x, data in zip(blocks, pack(blocks)):
                first, begin = done * BLOCK_IDS, at
                at = bisect_right(ends, first + len(x), begin)
                rows.append((part, done, len(x), zlib.crc32(x.astype("<u4").tobytes()), data,
                             docs[begin:at], [e - first for e in ends[begin:at]]))
                done += 1
            docs, ends = docs[at:], ends[at:]
            return pd.DataFrame(rows, columns=["part", "block", "n_ids", "crc32", "data",
                                               "doc_ids", "doc_ends"])

        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            shares = np.cumsum([*map(len, texts)]) // CHARACTERS
            for i, j in pairwise([0, *(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(texts)]):
                found = encoder.encode(texts[i:j])
                start = done * BLOCK_IDS + len(rest)
                docs += batch["doc"].iloc[i:j].tolist()
                ends += (np.cumsum([len(x) + 1 for x in found]) + start).tolist()
                rest = np.concatenate([rest, *(y for x in found for y in (x, [end_id]))], dtype="<u2",
                                      casting="unsafe")
                while len(rest) >= BLOCK_IDS * TOGETHER:
                    yield write(rest[:BLOCK_IDS * TOGETHER])
                    rest = rest[BLOCK_IDS * TOGETHER:]
        if len(rest):
            yield write(rest)

    return (docs.select(F.col(f"`{id_column}`").cast("long").alias("doc"),
                        F.col(f"`{text_column}`").alias("text"))
            .repartitionByRange("doc").sortWithinPartitions("doc").mapInPandas(run, _FILE))


def read_documents(files: DataFrame) -> DataFrame:
    """Documents of stored token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Ids are decoded block by block, so a
    document of any length passes through in pieces.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, count, crc, first = None, 0, 0, 0
        for batch in batches:
            rows = []
            ids = (x for i in range(0, len(batch), TOGETHER)
                   for x in unpack(*(batch[c].iloc[i:i + TOGETHER].tolist()
                                     for c in ("data", "n_ids", "crc32"))))
            for own, x, docs, ends in zip(batch["part"], ids, batch["doc_ids"],
                                          batch["doc_ends"]):
                if own != part:
                    part, count, crc, first = own, 0, 0, 0
                at = 0
                for doc, end in zip(docs, ends):
                    piece, at = x[at:end], end
                    crc, count = zlib.crc32(piece.tobytes(), crc), count + len(piece)
                    rows.append((part, doc, first, count, crc))
                    count, crc, first = 0, 0, first + count
                crc, count = zlib.crc32(x[at:].tobytes(), crc), count + len(x) - at
            yield pd.DataFrame(rows, columns=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = (files.repartition("part").sortWithinPartitions("part", "block")
            .mapInPandas(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long"))
    # One row for each written part, so this window is small.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(totals), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Write the token files of all documents of ``folder`` and list what they hold."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files(read(spark, folder, "documents"), path, end_id)
    return read_documents(stored(files, "token-files"))

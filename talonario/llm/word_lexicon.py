"""Word-level BPE through a lexicon of frequent words, stored as a minimal acyclic transducer.

Words that share a beginning share states, and words that share an ending share states too. Each
arc carries a number; their sum along a word is its position in the lexicon, which leads to its
token ids. The compiled file is memory-mapped, so all workers of a machine share its pages. Words
outside the lexicon go through the merges of the BPE model.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from talonario.llm.tables import read, stored
from talonario.session import run_folder

LEXICON_WORDS = 50_000  # frequent words that are compiled
REMEMBERED = 250_000  # words whose ids a task keeps at hand
TOGETHER = 256  # texts whose words are held at once

# The word pattern of the vocabulary file: contractions, letters, single digits, other signs.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPECIAL_CASE = re.compile("[^\x00-\u024f\u2010-\u203a]")  # letters whose lower case needs care
_to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _specials(path: str) -> tuple[dict[str, int], re.Pattern]:
    added = {t.content: i for i, t in _tokenizer(path).get_added_tokens_decoder().items()}
    return added, re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else "(?!)()")


def merged(word: str, path: str) -> list[int]:
    """Token ids of one word by the merges of the model."""
    mapped = _to_bytes.pre_tokenize_str(word)
    return [t.id for piece, _ in mapped for t in _tokenizer(path).model.tokenize(piece)]


def words_of(text: str, path: str) -> list[str]:
    """The words of a text as the tokenizer cuts them; its special tokens stay whole."""
    added, special = _specials(path)
    if any(token in text for token in added):
        return [w for part in special.split(text)
                for w in ([part] if part in added else words_of_plain(part, path))]
    return words_of_plain(text, path)


def words_of_plain(text: str, path: str) -> list[str]:
    """The words of a text without special tokens."""
    if text.isascii():
        text = text.lower()
    elif _SPECIAL_CASE.search(text):
        text = _tokenizer(path).normalizer.normalize_str(text)
    else:
        text = unicodedata.normalize("NFC", text).lower()
    return _WORDS.findall(text)


# -- the transducer --------------------------------------------------------------------------------
def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file image of the smallest automaton that maps each word to its ids."""
    known: dict[tuple, int] = {}  # states by what follows from them
    states: list[tuple] = []
    open_states: list[list] = [[False, []]]  # along the last word: whether final, arcs

    def close_to(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            key = final, tuple(arcs)
            if key not in known:
                known[key] = len(states)
                states.append(key)
            open_states[-1][1][-1] = open_states[-1][1][-1][0], known[key]

    last, words = b"", sorted(entries)
    for word in words:
        depth = len(os.path.commonprefix([last, word]))
        close_to(depth)
        for byte in word[depth:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        last = word
    close_to(0)
    start = len(states)
    states.append((open_states[0][0], tuple(open_states[0][1])))

    below: list[int] = []  # words that end in or after each state
    arcs = []
    for state, (final, out) in enumerate(states):
        n = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, n))
            n += below[target]
        below.append(n)
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    head = [table.shape[1], len(states), start, len(ends)]
    return b"".join(np.ascontiguousarray(x, np.int64).tobytes() for x in (
        head, *table, [final for final, _ in states], ends, [i for w in ids for i in w]))


class Lexicon:
    """Looks up many words at once in a memory-mapped transducer."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        arcs, states, self.start, ends = map(int, data[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, ends])
        (self.keys, self.targets, self.numbers, self.final, self.ends,
         self.ids) = np.split(data, cuts)[1:]

    def positions(self, words: list[str]) -> np.ndarray:
        """The position of each word in the lexicon, or -1."""
        if not len(self.keys):
            return np.full(len(words), -1)
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(w) for w in coded])
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(coded), np.uint8)
        state, number = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        alive, step = np.arange(len(words)), 0
        while len(alive := alive[sizes[alive] > step]):
            key = state[alive] << 8 | data[begins[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[at] == key
            state[alive[~fits]] = -1
            alive, at = alive[fits], at[fits]
            state[alive], step = self.targets[at], step + 1
            number[alive] += self.numbers[at]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)

    def ids_at(self, position: int) -> np.ndarray:
        """Token ids of the word at a position."""
        return self.ids[self.ends[position]:self.ends[position + 1]]


@lru_cache(maxsize=4)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


# -- jobs ------------------------------------------------------------------------------------------
def frequent_words(docs: DataFrame, text_column: str = "text",
                   most: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent words of all texts with their counts: columns ``word`` and ``n``.

    These are all words that are used so often that at most ``most`` are used as often. The least count
    comes from the number of words of each count, so the words need not be sorted.
    """
    counts = stored(
        docs.select(F.explode(F.split(F.lower(F.col(f"`{text_column}`")), r"[^\p{L}]+")).alias("word"))
        .where("word != ''").groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "word-counts")
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("n"))
    least = counts.groupBy("n").agg(F.count("*").alias("words")) \
        .withColumn("up_to", F.sum("words").over(order)).where(F.col("up_to") <= most) \
        .agg(F.min("n")).first()[0]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def publish_lexicon(words: DataFrame, path: str) -> str:
    """Compile ``words`` and hand the file to all executors; returns its name there.

    ``words`` is a bounded list; the file is written to the shared folder first.
    """
    spark = words.sparkSession
    entries = {r.word.encode(): merged(r.word, path) for r in words.select("word").collect()}
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder(spark, "lexicon"), name)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = files.create(target, False)
    stream.write(bytearray(compile_lexicon(entries)))
    stream.close()
    spark.sparkContext.addFile(str(files.makeQualified(target)))
    return name


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), TOGETHER):
            yield batch.iloc[i:i + TOGETHER]


def _encoder(path: str, name: str):
    seen: dict[str, int] = {}
    ids: list = []

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, added = _lexicon(name), _specials(path)[0]
        for batch in _slices(batches):
            if len(seen) > REMEMBERED:
                seen.clear()
                ids.clear()
            texts = [words_of(text or "", path) for text in batch["text"]]
            new = list(dict.fromkeys(w for words in texts for w in words if w not in seen))
            for word, at in zip(new, lexicon.positions(new) if new else ()):
                seen[word] = len(ids)
                ids.append(lexicon.ids_at(at) if at >= 0 else
                           [added[word]] if word in added else merged(word, path))
            packed = [np.asarray(x, "<u4").tobytes() for x in ids[len(ids) - len(new):]]
            ids[len(ids) - len(new):] = packed
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "ids": [b"".join([ids[seen[w]] for w in words]) for words in texts]})

    return encode


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
           lexicon: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, packed as little-endian 32-bit values.

    ``tokenizer`` is the path of a word-level BPE vocabulary in the format of the tokenizers
    library, readable on every machine. The ids equal those of that library without added special
    tokens. ``lexicon`` names a lexicon that is already published; by default the most frequent
    words of ``docs`` are compiled. A null or empty text has no ids. Other columns are ignored,
    and repeated rows are encoded one by one.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("doc_id"),
                       F.col(f"`{text_column}`").alias("text"))
    name = lexicon or publish_lexicon(frequent_words(docs), tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_encoder(tokenizer, name), f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ids, special tokens included."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _tokenizer(tokenizer)
        tokens = [model.id_to_token(i) for i in range(model.get_vocab_size())]
        for batch in _slices(batches):
            lists = [np.frombuffer(x, "<u4").tolist() for x in batch["ids"]]
            if model.decoder is None:  # tokens are then set side by side
                texts = [" ".join([tokens[i] for i in ids]) for ids in lists]
            else:
                texts = model.decode_batch(lists, skip_special_tokens=False)
            yield batch.assign(decoded=texts)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInPandas(run, f"{fields}, decoded string")


def run_token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for all documents of ``folder``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(read(spark, folder, "documents"), path), path).select(
        "doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Operators on texts against the tokenizers library, brute force and exact round trips."""

from __future__ import annotations

import cProfile
import hashlib
import os
import pstats
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from talonario.llm import contamination, main_text, toxicity, token_files, warc, word_lexicon
from talonario.llm.tables import stored
from talonario.session import run_folder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", "   ", "Hi <|endoftext|>a <|STARTOFTEXT|> it's 12 ça Σας ΟΔΟΣ İ", "it'LL x" * 50,
             "漢字 🎉🎉 a‍b \x1cb\x85c", "word " * 30_000, "x" * 5_000, "same", "same"]


def documents(spark, texts):
    """Texts with an id, and columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "d", "g", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, doc string, `group` string, part int")


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = {w.encode(): [i, i + 1][:1 + i % 2] for i, w in enumerate(
        ["a", "tap", "taps", "top", "tops", "straße", "stra", "über"])}
    file = tmp_path / "lexicon"
    file.write_bytes(word_lexicon.compile_lexicon(words))
    lexicon = word_lexicon.Lexicon(str(file))
    asked = [*(w.decode() for w in words), "ta", "tapsy", "", "zebra", "str"]
    got = [lexicon.ids_at(p).tolist() if p >= 0 else None for p in lexicon.positions(asked)]
    assert got == [words.get(w.encode()) for w in asked]
    assert len(lexicon.final) < sum(len(w) for w in words)  # shared beginnings and endings


def test_word_tokens_equal_the_library(spark):
    path, model = os.path.join(TOKENIZERS, "word_bpe_49k.json"), library("word_bpe_49k.json")
    rows = word_lexicon.decode(word_lexicon.encode(documents(spark, ODD_TEXTS), path), path)
    for row in rows.collect():
        ids = model.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == model.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("texts", [[], ["every word differs here"], [None, ""], ["same same"] * 2])
def test_word_tokens_of_few_words(spark, texts):
    path, model = os.path.join(TOKENIZERS, "word_bpe_49k.json"), library("word_bpe_49k.json")
    rows = word_lexicon.encode(documents(spark, texts), path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: model.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_frequent_words_stay_below_their_limit(spark):
    docs = documents(spark, ["a a a a b b b c c d d e"])
    assert {r.word for r in word_lexicon.frequent_words(docs, most=3).collect()} == {"a", "b"}
    assert {r.word for r in word_lexicon.frequent_words(docs, most=4).collect()} == {"a", "b", "c", "d"}


def test_token_files_round_trip(spark):
    path, model = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), library("byte_bpe_50k.json")
    files = stored(token_files.token_files(documents(spark, ODD_TEXTS), path, 2), "test-tokens")
    start = 0
    for row in token_files.read_documents(files).orderBy("doc_id").collect():
        ids = model.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc)
        start += len(ids)


@pytest.mark.parametrize("rows", [[], [["a  b", "\n \n c", "d\x1c\x1d e"], ["it's\t 'll\xa0 x", None]]])
def test_word_by_word_equals_whole_texts(rows):
    encoder = token_files.WordEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    model = library("byte_bpe_50k.json")
    random = np.random.default_rng(3)
    signs = list(" \n\t\x1c\x85\xa0\u2003ab'sé漢1²!,") + ["  ", "'ll", "<|endoftext|>"]
    mixed = ["".join(random.choice(signs, n)) for n in random.integers(0, 30, 3_000)]
    for texts in [*([t or "" for t in row] for row in rows), mixed, [t or "" for t in ODD_TEXTS]]:
        assert [x.tolist() for x in encoder.encode(texts)] == [
            model.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_encoded_many_at_a_time():
    encoder = token_files.WordEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    asked, model = [], library("byte_bpe_50k.json")

    class Counted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return model.encode_batch_fast(texts, **options)

    encoder.model = Counted()
    text = " ".join(f"w{i}é" for i in range(5_000))
    expected = model.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text])[0].tolist() == expected
    assert len(asked) < 50


def test_token_files_need_a_byte_level_vocabulary():
    with pytest.raises(ValueError):
        token_files.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))


def test_token_files_of_no_documents(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    files = stored(token_files.token_files(documents(spark, []), path, 2), "no-tokens")
    assert token_files.read_documents(files).count() == 0


def test_packed_blocks_round_trip():
    random = np.random.default_rng(5)
    blocks = [random.integers(0, 1 << 16, 700), np.zeros(2048, int), np.array([65535]),
              random.zipf(1.3, 2048) % 50_000, np.tile(random.integers(0, 50_000, 40), 50)]
    packed = token_files.pack(blocks)
    sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in blocks]
    assert all(map(np.array_equal, token_files.unpack(packed, [*map(len, blocks)], sums), blocks))
    for i, x in enumerate(blocks):  # each by itself, too
        assert np.array_equal(token_files.unpack(packed[i:i + 1], [len(x)], sums[i:i + 1])[0], x)


def test_blocks_of_prose_are_smaller_than_deflated_ones(spark, sf0001):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    encoder = token_files.WordEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ids = np.concatenate(encoder.encode(texts))
    blocks = [ids[i:i + 2048] for i in range(0, len(ids), 2048)]
    assert sum(map(len, token_files.pack(blocks))) < 0.95 * sum(len(zlib.compress(x.tobytes(), 9)) for x in blocks)


def test_packing_takes_little_memory():
    random = np.random.default_rng(4)
    blocks = [random.zipf(1.3, 2048) % 50_000 for _ in range(256)]
    tracemalloc.start()
    token_files.pack(blocks)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 56 * 256 * 2048  # bytes an id


def test_an_id_takes_few_operations():
    random = np.random.default_rng(4)
    blocks = [random.zipf(1.3, 2048) % 50_000 for _ in range(64)]
    sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in blocks]
    with cProfile.Profile() as profile:
        token_files.unpack(token_files.pack(blocks), [2048] * 64, sums)
    assert pstats.Stats(profile).total_calls < 100 * 2048  # on all blocks at once, both ways


def test_blocks_of_more_ids_are_refused():
    with pytest.raises(ValueError):
        token_files.pack([np.zeros(token_files.BLOCK_IDS + 1, int)])


def test_damaged_block_is_noticed():
    ids = np.arange(200)
    packed = token_files.pack([ids])
    assert token_files.unpack(packed, [200], [zlib.crc32(ids.astype("<u4").tobytes())])
    with pytest.raises(ValueError):
        token_files.unpack(packed, [200], [1])
    with pytest.raises(ValueError):  # bytes damaged for this test
        token_files.unpack([b"\xff" + packed[0][1:]], [200], [1])


def test_contamination(spark):
    item = ("The red kettle on the northern shelf holds nine silver coins. "
            "They belong to the old miller.")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, item)],
                                  "item_id long, text string")
    padding = "nothing of the kind stands in these plain words " * 40
    texts = [padding + item.upper() + padding, padding, None, "", item,
             "The red kettle on the northern shelf is empty today."]
    found = contamination.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (0, 4), (4, 1), (4, 4)}
    assert contamination.contaminated(documents(spark, texts), items.limit(0)).count() == 0


def test_contamination_survives_any_changed_word():
    """Items and changed words are made up for the test."""
    rng = np.random.default_rng(5)
    items = []
    for i in range(60):
        words = [f"w{x}" for x in rng.integers(0, 3000, 12 + i % 30)]
        end = 1 + i % 14 if i % 3 else len(words) - 1 - i % 4  # words of the answer
        words[-end - 1] += "."
        items.append((i, " ".join(words) + "."))
    index = contamination.ItemIndex(items)
    for item, text in items:
        words = text.split()
        for k, word in enumerate(words):
            changed = words[:k] + ["changed" + "." * word.endswith(".")] + words[k + 1:]
            passage = " ".join(["before"] * 30 + changed + ["after"] * 30)
            assert set(index.matches(passage)) == {item}
    question = "The red kettle on the northern shelf holds nine silver coins. "
    index = contamination.ItemIndex([(1, question + "They belong to the old miller.")])
    assert not index.matches(question + "Nobody knows who left them there.")


@pytest.mark.parametrize("size", [10, 13, 14, 20, 40])
def test_contamination_survives_two_changed_words_of_an_answer(size):
    rng = np.random.default_rng(size)
    question, answer = ([f"w{x}" for x in rng.integers(0, 3000, n)] for n in (20, size))
    index = contamination.ItemIndex([(1, " ".join(question) + "? " + " ".join(answer) + ".")]
                                    + [(2 + i, f"other{i} item{i} text{i} here{i}") for i in range(50)])
    for i in range(size):
        for k in range(i):
            changed = [f"x{j}" if j in (i, k) else w for j, w in enumerate(answer)]
            assert index.matches(" ".join(["before"] * 30 + question + changed + ["after"] * 30)), (i, k)


def test_retrieval_equals_exhaustive_scores():
    """Every item is scored for every passage by the plain formula."""
    rng = np.random.default_rng(9)
    items = [[f"w{int(x)}" for x in rng.exponential(25, rng.integers(5, 30))] for _ in range(70)]
    index = contamination.ItemIndex([(i, " ".join(w)) for i, w in enumerate(items)])
    mean = sum(map(len, items)) / len(items)
    holders = {w: sum(w in i for i in items) for i in items for w in i}
    retrieved = 0
    for _ in range(60):
        passage = {f"w{int(x)}" for x in rng.exponential(25, 60)}
        want = {}
        for i, words in enumerate(items):
            own = {w: np.log(1 + (len(items) - holders[w] + 0.5) / (holders[w] + 0.5)) * words.count(w) * 2.2
                   / (words.count(w) + 1.2 * (0.25 + 0.75 * len(words) / mean)) for w in set(words)}
            score = sum(x for w, x in own.items() if w in passage) / sum(own.values())
            if score >= contamination.THRESHOLD:
                want[i] = pytest.approx(score)
        got = dict(index.retrieve(np.array(sorted(index.terms[w] for w in passage if w in index.terms))))
        assert got == want
        retrieved += len(got)
    assert retrieved > 100


def test_contamination_looks_up_several_passages_at_once():
    rng = np.random.default_rng(4)
    items = [" ".join(f"w{int(x)}" for x in rng.exponential(60, 20)) for _ in range(200)]
    index = contamination.ItemIndex(list(enumerate(items)))
    padding = ["w9", "w8", "w7", "other", "words"] * 64 * 40
    with cProfile.Profile() as profile:
        assert not index.matches(" ".join(padding))
    assert pstats.Stats(profile).total_calls < 10 * len(padding) / index.span
    for at in range(0, 64 * 20, 61):  # wherever an item stands, across any border
        words = ["other"] * at + items[at % 200].split() + ["other"] * (64 * 20 - at)
        assert at % 200 in index.matches(" ".join(words))


def test_plain_texts_are_split_like_others():
    signs = [chr(i) for i in range(128)]
    text = "".join(f"Ab{s}c9_{s}{s}" for s in signs)
    assert contamination._words(text) == contamination._words(text + " é")[:-1]


def test_contamination_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(x)}" for x in rng.exponential(40, 15 + i)) for i in range(40)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = documents(spark, [" ".join(t.split()[:-2]) for t in texts])
    found = []
    for most in (100, 12):
        monkeypatch.setattr(contamination, "ITEMS", most)
        found.append({(r.doc_id, r.item_id): pytest.approx(r.score)
                      for r in contamination.contaminated(docs, items).collect()})
    assert len(found[0]) >= 30 and found[0].keys() == found[1].keys()
    assert all(found[0][k].expected == found[1][k] for k in found[0])


def test_main_text():
    page = """<html><head><title>No</title><style>p{}</style></head><body><header>Top</header>
        <nav><a href=x>Menu</a></nav><div id="cookie-notice">We use cookies</div><article><h1>A
        &amp; B</h1><p>First <b>bold</b> text with <a href=y>a link</a>.<p>Second<script>x("</p>")
        </script></article><div class="comments"><p>A reader's long comment, longer than all else,
        and longer still.</p></div><form>Name</form><footer>End</footer>"""
    assert main_text.main_text(page) == "A & B First bold text with a link. Second"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("wrapper", [
    '<div class="content no-sidebar">{}</div>', '<div class="content sidebar-right">{}</div>',
    '<article class="post has-comments">{}</article>', '<form id="page">{}</form>',
    '<form><div class="search-result"><article class="comments-open">{}</article></div></form>'])
def test_main_text_in_wrappers_with_telling_names(wrapper):
    inside = """<h1>Title</h1><p>The first paragraph of the article.<p>The second one.
        <div class="share">Share this</div>"""
    page = "<nav><a href=x>Menu</a></nav>" + wrapper.format(inside) + """<div class="comments"><p>
        A reader's comment that is much longer than the whole article, and goes on and on.</div>"""
    text = "Title The first paragraph of the article. The second one."
    assert main_text.main_text(page) == text
    assert main_text.main_text(page.split('<div class="comments">')[0]) == text


def test_main_text_keeps_all_dense_branches():
    entries = "".join(f"<dt>{'t' * 10}<dd>{'d' * 100}" for _ in range(10))
    links = "<ul>" + "<li><a href=x>Elsewhere</a>" * 5 + "</ul>"
    page = f"{links}<article><h1>Title</h1><p>{'p' * 200}</p><dl>{entries}</dl></article>"
    want = " ".join(["Title", "p" * 200, *["t" * 10, "d" * 100] * 10])
    assert main_text.main_text(page) == want
    apart = f"<article><p>{'a' * 300}</article>{links}<article><p>{'b' * 200}</article>"
    assert main_text.main_text(apart) == "a" * 300 + " " + "b" * 200


def test_main_text_of_careless_markup():
    """Stray quotes, images within words, and tags that never end."""
    page = """<article><p title=it's>First paragraph of text.</p><p>I don't know the second.</p>
        <div class="a"">Third and <a title="x > y">fourth</a>, foo<img src=x>bar.</div></article>"""
    assert main_text.main_text(page) == ("First paragraph of text. I don't know the second. "
                                         "Third and fourth, foobar.")
    assert main_text.main_text("<p>text before a < b and <a href='x") == "text before a < b and <a href='x"
    for part in ("<a ", '<a b="', "<!", "</x ", "<!--"):
        main_text.parse(part * 300_000)  # takes minutes if each part looks through all that follow


def test_extract_text(spark):
    pages = [(1, "u", "<p>Ünï &amp; x"), (1, "u", "<p>Ünï &amp; x"), (None, None, None), (2, "u", "")]
    rows = spark.createDataFrame([(*p, "t", 9) for p in pages],
                                 "page_id long, url string, html string, text string, n_chars int")
    got = sorted(map(tuple, main_text.extract_text(rows).collect()), key=str)
    assert got == sorted([(1, "u", "Ünï & x", 7)] * 2 + [(None, None, "", 0), (2, "u", "", 0)], key=str)
    assert main_text.extract_text(rows.limit(0)).count() == 0


def test_archives_of_odd_tables(spark):
    """Null and repeated ids, and columns that clash with names the operator uses."""
    pages = [(1, "u", "a" * 2000), (2, "u", "a" * 2000), (None, "u", "a" * 2000), (None, "u", "b"), (3, "u", "c"),
             (3, "u", "c")]
    rows = spark.createDataFrame([(*p, "d", "n") for p in pages],
                                 "page_id long, url string, html string, digest string, name string")
    folder = run_folder(spark, "test-warc")
    whole = warc.write_archives(rows.repartition(4), folder + "/whole")
    members = warc.normalise_archives(whole, folder + "/members")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(members).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 2000, "revisit", 2), (2, 2000, "response", None), (None, 2000, "response", None),
        (None, 1, "response", None), (3, 1, "response", None), (3, 1, "response", None)], key=str)
    files, local = warc._open(members.first().path)
    with files.open_input_stream(local) as stream:
        assert b"\r\nWARC-Date: 20" in stream.read()
    none = warc.write_archives(rows.limit(0), folder + "/none")
    assert warc.read_archives(warc.normalise_archives(none, folder + "/none-members")).count() == 0
    assert [warc._uri(p) for p in ("s3a://bucket/a", "hdfs://host/a", "/a")] == [
        "s3://bucket/a", "hdfs://host/a", "/a"]


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 600
    pages = [(1, "u", big), (5, "u\r\nWARC-Type: x", big), (3, None, big), (7, "u", "a\r\n\r\nb"),
             (8, "u", "a\r\n\r\nb"), (9, "u", None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_folder(spark, "test-warc")
    whole = warc.write_archives(rows, folder + "/whole")
    got = {r.page_id: r for r in warc.read_archives(
        warc.normalise_archives(whole, folder + "/members")).collect()}
    for page, _, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.payload_bytes == len(payload)
        assert row.refers_to == (5 if page in (1, 3) else None)
        assert row.payload == (None if page in (1, 3) else payload)


def test_clauses_are_matched_in_context():
    """The insults are made up for the test."""
    grammar = toxicity.Grammar()
    kinds = {"He is an idiot": "insult", "You are an idiot": "aimed insult",
             "You are not an idiot": "denied", "She said idiot": "quoted",
             "I will hurt you": "aimed threat", "Not now. Idiot": "insult"}
    for text, kind in kinds.items():
        assert dict(zip(toxicity.KINDS, grammar.matches(text)))[kind] == 1, text
    assert grammar.score("You are an idiot") > 0.5 > grammar.score("You are not an idiot")
    assert grammar.score(None) == grammar.score("") < 0.5


def test_toxicity_learns_new_words(spark):
    """The insulting word is invented; its endings vary."""
    texts = [f"word{i} plain{i % 7} " + (f"{chr(97 + i // 8)}x blorgo{chr(97 + i % 8)}"
                                              if i % 4 == 0 else "") for i in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)],
                                   "doc_id long, toxic int")
    grammar = toxicity.fit(documents(spark, texts), labels)
    assert grammar.score("that blorgox") > 0.5 > grammar.score("that plain word")
    assert toxicity.fit(documents(spark, texts), labels.limit(0)) == toxicity.Grammar()


def test_equal_texts_take_the_label_of_most(spark):
    """The insulting word is invented."""
    texts = [f"word{i} plain" + " blorgo" * (i % 4 == 0) for i in range(80)] + ["you blorgo"] * 3
    labels = [(i, int(i % 4 == 0)) for i in range(80)] + [(80, 1), (81, 0), (82, 1)]
    found = {toxicity.fit(documents(spark, texts).repartition(n), spark.createDataFrame(
        labels, "doc_id long, toxic int")).score("you blorgo") for n in (1, 7)}
    assert max(found) - min(found) < 1e-9

"""URL filter, token alignment and spelling variants against brute force, on small invented rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from reefcast.llm import spelling, token_alignment, url_filter
from reefcast.llm.edit_index import EditIndex

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented_words(rng: random.Random, n: int, low: int = 2, high: int = 8) -> list[str]:
    return sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(low, high))) for _ in range(n)})


def test_edit_index_finds_all_pairs():
    rng = random.Random(1)
    for size in (1, 2, 5, 30, 150, 150, 400):
        words = invented_words(rng, size)
        found = {(i, j) for side in (words, [w[::-1] for w in words]) for i, j in EditIndex(side).near().tolist()}
        assert found == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if apart_by_one(a, b)}


@pytest.mark.parametrize("shard_words", [40, 10_000])
def test_near_words_across_shards(spark, shard_words):
    words = invented_words(random.Random(2), 500, 3, 7)
    rows = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), shard_words).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == {(a, b) for a in words for b in words if apart_by_one(a, b)}


def test_spelling_forms(spark):
    counts = {"receive": 1000, "recieve": 20, "receeve": 60, "receve": 9, "receives": 200, "planets": 50, "planetz": 50, "blanets": 5, "faraway": 7}
    got = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    near = {w: [x for x in counts if apart_by_one(w, x)] for w in counts}
    assert {w: r.n_near for w, r in got.items()} == {w: len(v) for w, v in near.items()}
    assert (got["receeve"].form, got["receeve"].form_n) == ("receive", 1000)
    assert (got["receives"].form, got["receives"].root) == ("receive", "receive")
    # The tie of `planets` and `planetz` is not a form of either; `blanets` is near one of them only.
    assert [got[w].form for w in ("planets", "planetz", "blanets", "faraway", "recieve")] == [None, None, "planets", None, None]
    assert got["faraway"].root == "faraway" and got["faraway"].n_near == 0


def test_forms_are_followed_to_the_end(spark):
    chain = ["abcdefgh", "abcdefg", "abcdef", "abcde", "abcd"]
    rows = [(w, 5 * 6**i) for i, w in enumerate(chain)]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r.word: (r.form, r.root) for r in got} == {w: (f, chain[-1]) for w, f in zip(chain, chain[1:] + [None])}


def test_vocabulary(spark):
    docs = [(1, "Ångström ångström ÅNGSTRÖM straße×2 naïve-looking", "x"), (1, None, "x"), (None, "ångström Looking\nlooking 3looking4", "x"), (2, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, word string")
    want = Counter()
    for _, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want["".join(c.lower() if c.isascii() else c for c in run)] += 1
    got = {r.word: r.n for r in spelling.vocabulary(spelling.letter_runs(df), 6, 2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 2}
    empty = spelling.spelling_forms(spelling.vocabulary(spelling.letter_runs(df.limit(0))))
    assert empty.count() == 0


@pytest.fixture(scope="module")
def token_texts():
    words = "the quick brown naïve Straße 東京 日本語 12345 it's re-entry foo_bar <s> <|endoftext|> 🙂🙂 antidisestablishment".split()
    rng = random.Random(3)
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return texts + [None, "", " ", "  two  spaces\n\n\tand tabs ", "▁ given", "nul\0byte", texts[0], texts[0], "日本語" * 500, "x" * 5000]


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR is not set")
def test_token_alignment(spark, token_texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    with open(FILES[0].replace(".json", ".tiktoken"), "rb") as lines:
        a_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, size):
        end, out = 0, []
        for i in ids:
            end += size(i)
            out.append((end - size(i), end, i))
        return out

    want = []
    for text in token_texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if text and (b"".join(map(a_bytes.get, a)) != (" " + text).encode() or b"".join(map(b_bytes, b)) != (" " + text).encode()):
            a, b = [], []
        a, b = spans(a, lambda i: len(a_bytes[i])), spans(b, lambda i: len(b_bytes(i)))
        links, j = [], 0
        for start, end, i in a:
            while b[j][1] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][0] < end:
                links.append((i, b[k][2]))
                k += 1
        groups, last = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if last <= s and e <= end) for side in (a, b)))
            last = end
        want.append((len(a), len(b), groups, links))
    texts_with = Counter(pair for *_, links in want for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in texts_with.items():
        highest[i] = max(highest[i], n)
    rows = [
        (key, n_a, n_b, len(groups), len(links), ";".join(groups), sum(texts_with[p] == highest[p[0]] for p in links), sum(map(texts_with.get, links)))
        for key, (n_a, n_b, groups, links) in enumerate(want)
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(token_texts)], "doc_id long, text string, pairs string").repartition(3)
    got = token_alignment.score_links(token_alignment.align_texts(docs, *FILES)).collect()
    assert sorted(map(tuple, got)) == rows
    assert rows[0][1] and rows[44][1] == 0
    assert token_alignment.score_links(token_alignment.align_texts(docs.limit(0), *FILES)).count() == 0


def test_split_url_and_rules(spark):
    urls = {
        "https://WWW.Example.COM/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "ftp://x.net/es/#a?b": ("x.net", "/es/", "net/es/"),
        "//x.net/es/": ("", "", None),
        "http://x.com": ("x.com", "", None),
        "http://x.org://y.com/": ("x.org:", "//y.com/", None),
        "a\n://com/": ("com", "/", "com/"),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = list(enumerate(urls)) + [(0, next(iter(urls)))]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "own") for i, u in rows], "page_id long, url string, host string"))
    found = got.collect()
    assert len(found) == len(rows) and all(r.verdict in ("allow", "block") for r in found)
    assert {(r.page_id, r.host, r.path, r.rule) for r in found} == {(i, *urls[u]) for i, u in rows}
    assert url_filter.judge_urls(got.select("page_id", got.host.alias("url")).limit(0)).count() == 0


def test_unruled_urls_are_judged_by_looks(spark):
    """Rules know one half of each kind of host; the trees have to find the other half."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(7))
    rows, bad = [], {}
    for i in range(3000):
        bad[i] = i % 3 == 0
        host = ("spam" if bad[i] else "news") + (".known" if i % 2 else ".new")
        tail = f"{rng.randint(10**8, 10**9)}?a={rng.randint(0, 999)}&b=1&c=2" if bad[i] else f"{word()}/{word()}"
        rows.append((i, f"http://{word()}.{host}/{word()}/{tail}"))
    rules = [("block", "spam.known/"), ("allow", "news.known/")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert all((r.verdict == "block") == bad[r.page_id] for r in got if r.rule)
    right = [(r.verdict == "block") == bad[r.page_id] for r in got if not r.rule]
    assert len(right) == 1500 and sum(right) > 1450

"""Spelling variants, repeated phrases and aligned tokens against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from casetrends.llm.repeated_phrases import without_repeated_phrases
from casetrends.llm.spelling_variants import spelling_variants
from casetrends.llm.token_alignment import TokenizerPair, align_documents

SCHEMA = "doc_id bigint, text string, n bigint, kept string"


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, k, "x") for k, t in enumerate(texts)], SCHEMA)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("at_once", [8_000_000, 20])
def test_spelling_variants_match_a_comparison_of_all_words(spark, monkeypatch, at_once):
    monkeypatch.setattr("casetrends.llm.spelling_variants.WORDS_AT_ONCE", at_once)
    rng = random.Random(5)
    letters = "abÿ"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(200)]
    texts = [" ".join(w.replace("a", "A") for w in rng.choices(words, k=400, weights=[k**3 for k in range(200)])) for _ in range(8)] + [None, "", "×÷ 12 ab", "long" * 50_000] * 3
    texts.append("uvwxy " * 3 + "uvwxz " * 6 + "uvwaz " * 12)  # the first leads to the last by way of the second
    counts = Counter(m for t in texts for m in re.findall("[a-zÀ-ÿ]+", (t or "").replace("A", "a")))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if _near(v, w)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 2 * known[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known}
    found = [tuple(r) for r in spelling_variants(_frame(spark, texts)).collect()]
    assert set(found) == want and len(found) == len(want) and any(r[1] and r[2] != r[1] for r in want)


def test_no_words_give_no_variants(spark):
    assert spelling_variants(_frame(spark, [None, "", "ab"])).count() == 0


def _without_repeats(texts, length=20):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        again = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                again[i : i + length] = [True] * length
            seen.add(window)
        want[k] = (len(words), sum(again), " ".join(w for w, r in zip(words, again) if not r))
    return want


@pytest.mark.parametrize("of_one_anchor", [5_000, 2])
def test_repeated_phrases_match_a_set_of_all_windows(spark, monkeypatch, of_one_anchor):
    monkeypatch.setattr("casetrends.llm.repeated_phrases.OF_ONE_ANCHOR", of_one_anchor)
    rng = random.Random(6)
    words = [f"w{k}é" if k % 5 else f"W{k}" for k in range(60)]
    base = [rng.choices(words, k=rng.randint(15, 90)) for _ in range(8)]
    texts = [" ".join(b) for b in base]
    for b in base * 4:
        near = list(b)
        near[rng.randrange(len(near))] = rng.choice(words)
        texts.append("\n".join(near) + " ")
    texts += [texts[0], texts[0].lower(), texts[2] + " x " + texts[2], "la " * 60, "la " * 45, None, "", " \t", "one", "big word " + "the same words " * 120_000]
    found = without_repeated_phrases(_frame(spark, texts))
    assert found.columns == ["doc_id", "text", "n", "n_words", "n_removed", "kept"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == _without_repeats(texts)


def test_rows_given_twice_are_one_document_and_rows_without_an_id_stay_whole(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    found = without_repeated_phrases(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30)]
    assert without_repeated_phrases(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("at_once", [8_000_000, 40])
def test_aligned_tokens_match_whole_texts_aligned_token_by_token(spark, monkeypatch, tokenizer_files, at_once):
    monkeypatch.setattr("casetrends.llm.token_alignment.PAIRS_AT_ONCE", at_once)
    texts = ["The cat's  2021 hat,\n sat. ", "The cat's  2021 hat,\n sat. ", " naïve 日本語 \x00 <0x41> <|endoftext|> </s>", "a▁b", "a b c\u0085 d", None, "", "x", "aaaa" * 3000 + " the end"]
    both = TokenizerPair(*(open(f, "rb").read() for f in tokenizer_files))
    links, shown = {}, {}
    for k, text in enumerate(texts):
        links[k], groups, n_a, n_b = Counter(), [], 0, 0
        a = both.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = both.b.encode(text or "")
        spelt = [[both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]]
        if text and all(b"".join(s) == (" " + text).encode() for s in spelt):
            n_a, n_b = len(a), len(b)
            while a:
                of_a, of_b, ahead = [], [], 0
                while not of_a or ahead:
                    side, ids, sign = (0, a, 1) if ahead <= 0 else (1, b, -1)
                    (of_b if side else of_a).append(ids.pop(0))
                    ahead += sign * len(spelt[side].pop(0))
                groups.append(f"{','.join(map(str, of_a))}|{','.join(map(str, of_b))}")
                links[k].update((x, y) for x in of_a for y in of_b)
        shown[k] = (n_a, n_b, len(groups), sum(links[k].values()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    docs = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (x, _), n in docs.items():
        most[x] = max(most.get(x, 0), n)
    want = {
        k: (*shown[k][:4], sum(n for p, n in links[k].items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in links[k].items()), shown[k][4]) for k in links
    }
    assert {r[0]: tuple(r[1:]) for r in align_documents(_frame(spark, texts), *tokenizer_files).collect()} == want
    assert [shown[k][0] > 0 for k in range(9)] == [True, True, True, False, True, False, False, True, True]


def test_a_corpus_without_text_has_no_tokens(spark, tokenizer_files):
    assert [tuple(r) for r in align_documents(_frame(spark, [None]), *tokenizer_files).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]

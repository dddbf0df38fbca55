"""Toxicity, differences between sources and spelling variants, on small rows built here with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeledger.llm.divergence import audit_sources
from lakeledger.llm.spelling import count_words, group_variants
from lakeledger.llm.toxicity import LONGEST_PART, ToxicityModel, sample_labels, score, train, worst_words

ODD_TEXTS = [None, "", " \n\t", "...", "x", "\x00 a\x00b", "ÀÉ× ÷ßÿ", "日本語 🙂 é", "ab " * 30_000, "Zz" * 20_000]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentences(draw: random.Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ta", "re", "no", "su", "ve"]
    return [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(4, 25))) for _ in range(count)]


def test_insults_are_found_in_any_dress(spark):
    draw = random.Random(4)
    insults = ["grumbfex", "dwilpot"]  # made up for the test

    def insulted(text: str) -> str:
        words = text.split()
        words.insert(draw.randrange(len(words) + 1), draw.choice(insults) + draw.choice(["", "s", "ka", "!"]))
        return " ".join(words)

    rows = [(text, 0) for text in sentences(draw, 400)] + [(insulted(text), 1) for text in sentences(draw, 200)]
    model = train(spark.createDataFrame(rows, "text string, toxic int"))
    clean = sentences(draw, 100)
    toxic = [insulted(text) for text in sentences(draw, 100)] + ["kalo g.r.u.m.b.f.e.x mi", "no d w i l p o t re", "ta GRUMB_FEX", "su dwi-lpot lo"]
    asked = [(n, text, "b") for n, text in enumerate(clean + toxic + ODD_TEXTS)]
    got = {row.id: row.score for row in score(spark.createDataFrame(asked, "id int, text string, score string"), model).collect()}
    assert len(got) == len(asked) and all(0 <= value <= 1 for value in got.values())
    assert [asked[n][1] for n in range(len(clean)) if got[n] >= 0.5] == []
    assert [text for n, text in enumerate(toxic, len(clean)) if got[n] < 0.5] == []
    assert got[len(asked) - len(ODD_TEXTS)] == got[len(asked) - len(ODD_TEXTS) + 1] < 0.5


def test_a_very_long_text_counts_to_its_end(spark):
    model = train(spark.createDataFrame([(f"{text} grumbfex", 1) for text in sentences(random.Random(1), 40)] + [(text, 0) for text in sentences(random.Random(2), 80)], "text string, toxic int"))
    filler = "kalo mita " * (LONGEST_PART // 8)
    got = score(spark.createDataFrame([(filler + "grumbfex",), (filler,)], "text string"), model).collect()
    assert got[0].score > 0.5 > got[1].score


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    assert score(empty, train(empty)).collect() == []
    assert score(spark.createDataFrame([("a text",)], "text string"), train(empty)).first().score < 0.5
    labels = spark.createDataFrame([(n, n % 2) for n in range(4000)] + [(1, 0), (None, 1), (5, None)], "id int, toxic int")
    kept = sample_labels(labels, "id", "toxic", rows_per_label=100).collect()
    assert 100 < len(kept) < 300 and len({row.id for row in kept}) == len(kept) and {row.toxic for row in kept} == {0, 1}


def test_word_values_are_normalised():
    import numpy as np
    import pyarrow as pa

    weights = np.ones_like(ToxicityModel(np.zeros(32**4, np.float32)).weights)
    four, none = worst_words(pa.array(["abcd", "abc"]), weights)
    assert (round(four, 6), none) == (1, 0)


def brute_force_audit(rows, least_docs: int) -> set:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [word.translate(LOWER) for word in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang, seen in documents.items():
        terms = [term for term, n in seen.items() if n >= least_docs]
        own = {source: count for (other, source), count in counts.items() if other == lang}

        def shares(count):
            total = sum(count[term] for term in terms)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(terms)) for term in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        share, all_of = {source: shares(count) for source, count in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum(apart(share[source][term], share[other][term]) for term in terms), other.encode()) for other in own if other != source]
            typical = [(-apart(share[source][term], all_of[term]), term.encode()) for term in terms if own[source][term] and share[source][term] > all_of[term]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:10])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("least_docs", [2, 10, 10_000])
def test_sources_against_brute_force(spark, least_docs):
    draw = random.Random(7)
    rows = [(text, draw.choice(["aa", "bb", None]), draw.choice(["s1", "s2", "S1", "é", "", None])) for text in sentences(draw, 300) + ODD_TEXTS * 3]
    rows += [("Alone here", "cc", "only"), (None, "dd", "s1"), (None, "dd", "s2")] + [rows[0]] * 50
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, term int, number string").repartition(5)
    got = [tuple(row) for row in audit_sources(docs, least_docs=least_docs).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force_audit(rows, least_docs)
    assert audit_sources(docs.limit(0)).collect() == []


def test_spelling_variants_against_brute_force(spark):
    draw = random.Random(3)
    base = ["abcdef", "aabbcc", "éabcdeé", "abcdefg", "zzzzzz", "xaaaaaay"]
    counts = Counter({word: draw.randint(1, 2000) for word in base})
    for word in base * 12:
        for _ in range(2):
            place, letter = draw.randrange(len(word)), draw.choice("abcxyzé")
            word = draw.choice([word[:place] + word[place + 1 :], word[:place] + letter + word[place:], word[:place] + letter + word[place + 1 :]])
            counts[word] += draw.choice([1, 6, 30, 200])
    texts = [f"{word.upper() if word.isascii() else word}, " * n for word, n in counts.items()] + ODD_TEXTS
    docs = spark.createDataFrame([(text, "w") for text in texts], "text string, word string").repartition(4)
    seen = Counter(word.translate(LOWER) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    seen = {word: n for word, n in seen.items() if len(word) >= 6 and n >= 5}

    def near(one: str, two: str) -> bool:
        if len(one) == len(two):
            return sum(a != b for a, b in zip(one, two)) == 1
        short, long = sorted((one, two), key=len)
        return len(long) == len(short) + 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    neighbours = {word: [other for other in seen if near(word, other)] for word in seen}
    forms = {}
    for word, others in neighbours.items():
        best = min(others, key=lambda other: (-seen[other], other), default=None)
        forms[word] = best if best and seen[best] >= 5 * seen[word] else None
    want = set()
    for word in seen:
        root = word
        while forms[root]:
            root = forms[root]
        want.add((word, forms[word], root, seen[word], len(neighbours[word]), seen.get(forms[word])))
    got = [tuple(row) for row in group_variants(count_words(docs)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(root not in (word, form) for word, form, root, *_ in got)
    assert group_variants(count_words(docs.where(F.lit(False)))).collect() == []

"""Each corpus operator against a brute-force version, on small rows built here with odd ones among them."""

from __future__ import annotations

import gc
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeledger.llm import bpe, host_quality, language_id, licenses, mixing, repeats, simhash, token_files, vector_search
from lakeledger.llm.main_text import Page, extract_main_text
from lakeledger.llm.texts import ChunkEncoder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_texts(seed: int = 1, count: int = 150) -> list[str | None]:
    """Random texts in two invented languages, with copies, near copies, shared passages and odd texts."""
    draw = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ta", "re"], "bb": ["sch", "ein", "ung", "ver", "öt"]}
    texts: list[str | None] = []
    for number in range(count):
        parts = syllables["aa" if number % 2 else "bb"]
        texts.append(" ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(draw.randint(1, 120))))
    shared = " ".join(f"w{n}" for n in range(30))
    texts += [texts[3], texts[3], texts[4] + " end", f"{texts[5]} {shared} tail", f"{shared}\n{texts[6]}", f"{shared} {shared}"]
    return texts + [None, "", " \n\t", "...", "x", "A b", "two  spaces\x0b and\x0c tabs\t", "<|endoftext|> a  <|endoftext|>", "long" * 5000, "日本語 🙂 é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 3 % 1009, text, "aa" if n % 2 else "bb", None if n % 9 == 0 else f"s{n % 4}", 0) for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def texts_of(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_language_of_held_out_texts(docs):
    pieces = sorted({" k", " l", " s", "ka", "lo", "mi", "ta", "re", "sch", "ein", "ung", "ver", *"aklomitreschungvö"})
    model = language_id.train(docs.where("doc_id % 4 < 2"), pieces)
    found = language_id.identify(docs, model).where("doc_id % 4 >= 2").collect()
    clear = [row for row in found if row.doc_id < 450 and len(row.text) > 40]  # copies and odd texts follow, under either label
    assert len(clear) > 30 and all(row.lang_pred == row.lang and row.score > 0.9 for row in clear)
    silent = [row for row in language_id.identify(docs, model).collect() if not re.search(r"[^\W\d_]", row.text or "")]
    assert silent and all((row.lang_pred, row.score) == ("und", 0.0) for row in silent)


def test_long_pieces_and_marks_take_part(tmp_path):
    import base64

    tokens = [" internationalisation", "क\u094dष", " \u093eक", "ab1", "a b", "\u093e"]
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(token.encode()).decode()} {rank}\n" for rank, token in enumerate(tokens)))
    pieces = language_id.vocabulary_pieces(str(tmp_path / "ranks"))
    assert set(pieces) == {" internationalisation", "क\u094dष", " \u093eक", "\u093e"}
    index = language_id.hashed_vocabulary(pieces)
    probability = np.full((len(index) + 2, 1), 1e-9)
    probability[index.get_indexer(language_id.hashed_vocabulary([" internationalisation"]))] = 0.5
    assert np.exp(language_id.Lattice(["internationalisation"], index).log_scores(probability))[0, 0] == pytest.approx(0.5)


def test_segmentations_add_up():
    probability = np.array([[0.3], [0.2], [0.1], [0.25], [0.0], [0.0]])  # " a", "b", "ab", " ab", unknown, none
    lattice = language_id.Lattice(["ab", "a", "abb"], language_id.hashed_vocabulary([" a", "b", "ab", " ab"]))
    assert np.exp(lattice.log_scores(probability)[:2, 0]) == pytest.approx([0.3 * 0.2 + 0.25, 0.3])


def test_near_duplicates(docs):
    prints = {}
    for key, text in texts_of(docs).items():
        words = WORDS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
        runs = [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
    group = {key: key for key in prints}
    for _ in prints:
        group = {key: min(group[other] for other in prints if (prints[key] ^ prints[other]).bit_count() <= 2) for key in prints}
    got = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert got == {key: (prints[key], group[key]) for key in prints}


@pytest.mark.parametrize("crowd", [20, 400])
def test_anchors_lose_no_link(crowd):
    draw = np.random.default_rng(crowd)
    near = draw.integers(-(2**63), 2**63 - 1) ^ (1 << draw.integers(0, 63, (crowd, 3))).sum(axis=1)
    values = np.unique(np.concatenate([near, draw.integers(-(2**63), 2**63 - 1, 300)]))
    rows, anchors = simhash.nearby_anchors(values, 2)
    order = np.argsort(anchors, kind="stable")
    left, right = simhash.anchor_links(anchors[order], values[rows[order]], 2)
    found = simhash.lowest_reachable(len(values), rows[order][left], rows[order][right])
    one, other = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    assert np.array_equal(found, simhash.lowest_reachable(len(values), one, other))


def test_repeated_passages(docs):
    texts = texts_of(docs)
    words = {key: WORDS.findall(text) for key, text in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for key, own in words.items():
        for n in range(len(own) - 12):
            first.setdefault(tuple(own[n : n + 13]), key)
    got = {row.doc_id: row for row in repeats.remove_repeats(docs).collect()}
    for key, own in words.items():
        cut = {n + place for n in range(len(own) - 12) if first[tuple(own[n : n + 13])] < key for place in range(13)}
        assert (WORDS.findall(got[key].text), got[key].n_words, got[key].n_removed) == ([word for n, word in enumerate(own) if n not in cut], len(own), len(cut))
        assert cut or got[key].text == texts[key]


def test_white_space_outlives_the_cut(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [(1, f"{passage}\n\n  end\t"), (2, f"\tone\n  two {passage}\n\n    three  four\n")]
    got = {row.doc_id: row.text for row in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\tone\n  two\n\n    three  four\n"}


def test_main_text(spark):
    page = "<body><div class=menu><a href=x>Home</a></div><div id=story><h1>Title</h1><p>One, two &amp; three,<br>four<ul><li>five</ul></div><div class='user-comments'><p>So, very, good</div><footer>end"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>only</nav>"), (5, "a < b <p")], "page_id int, html string")
    assert [row.text for row in extract_main_text(pages).orderBy("page_id").collect()] == ["Title\nOne, two & three, four\nfive", "", "", "", "a < b"]
    assert Page("<div>" * 5000 + "deep").text() == "deep"


@pytest.mark.parametrize("wrapper", ["content with-sidebar", "no-sidebar", "elementor-widget-container", "post comments-open"])
def test_wrappers_named_after_what_stands_beside_the_article(wrapper):
    story = "<h1>Title</h1></header><p>One, two, three, four, five.<p>Six, seven, eight, nine."
    comments = "<div id=comments>" + "<div class=comment><p>So, very, good</div>" * 9 + "</div>"
    page = f"<div class=sidebar><p>Old, older</div><div class='{wrapper}'><div class='elementor-widget'><header class='entry-header'>{story}</div>{comments}</div>"
    assert Page(page.replace("<header class='entry-header'>", "<div class='entry-header'>").replace("</header>", "</div>")).text() == "Title\nOne, two, three, four, five.\nSix, seven, eight, nine."
    assert Page(f"<article><header class='entry-header'>{story}</article>").text() == "Title\nOne, two, three, four, five.\nSix, seven, eight, nine."


def test_text_split_over_two_articles():
    page = "<body><article><p>One, two, three, four.<p>Five, six, seven.</article><article><p>Eight, nine, ten.</article><div><p>x</div>"
    assert Page(page).text() == "One, two, three, four.\nFive, six, seven.\nEight, nine, ten."


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    got = {row.doc_id: (row.start, row.n_tokens, zlib.crc32(row.ids)) for row in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for key, text in sorted(texts_of(docs).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert got[key] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_only_unusual_chunks_go_through_the_whole_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = token_files.LibraryTokenizer(file.read())
    library = tokenizer.tokenizer
    tokenizer.tokenizer = Mock(wraps=library)
    unusual = ["l'eau", "", " it's", "a\n\nb", "\u4e2d", " x9", "\n"]
    chunks = [" one", " three.\nFour,", *unusual, "\u00e9t\u00e9...", " 12%\n5", " three.\nFour,"]
    assert tokenizer(pa.array(chunks)).to_pylist() == [library.encode(chunk, add_special_tokens=False).ids for chunk in chunks]
    assert tokenizer.tokenizer.encode_batch_fast.call_args.args == (unusual,)


@pytest.mark.parametrize("special", ["<|endoftext|>", "\0"])
def test_chunks_of_several_slices_are_encoded_once(special):
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = token_files.LibraryTokenizer(file.read())
    seen = []
    encoder = ChunkEncoder(lambda chunks: seen.extend(chunks.to_pylist()) or tokenizer(chunks), special, remember=6)
    slices = [["One two three.", None, "two  four"], [], ["five two three.", f"a{special} b"], ["One two"]]
    for _ in range(3):  # more than the encoder remembers
        seen.clear()
        for texts, (offsets, ids) in zip(slices, encoder.each([pa.array(texts, pa.string()) for texts in slices]), strict=True):
            want = [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
        assert len(seen) == len(set(seen))


def test_coder_begins_at_any_checkpoint_and_sees_damage():
    ids = np.random.default_rng(2).zipf(1.3, 700_000) % 5000
    coder = token_files.Coder(token_files.frequency_table(np.bincount(ids)))
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(len(ids), **block), ids)
    assert np.array_equal(coder.decode(len(ids), **block, begin=1, end=2), ids[token_files.STEPS * 1024 :][: token_files.STEPS * 1024])
    with pytest.raises(ValueError):
        coder.decode(len(ids), **block | {"stream": block["stream"][:400] + b"\1\2\3\4" + block["stream"][404:]})


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "x\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/code.py", "nothing"), ("a/d/code.py", None), ("e/code.py", ""),
        ("a/b/own.py", "prose\n# Licensed under the Apache License, Version 2.0.\nprose"), (None, "Released under the MIT License."),
    ]
    got = {row.path: (row.license, row.licensed_by) for row in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"), "a/b/c/code.py": ("GPL-3.0", "a/b"), "a/d/code.py": ("MIT", "a"),
        "e/code.py": (None, None), "a/b/own.py": ("Apache-2.0", "a/b/own.py"), None: (None, None),
    }


def test_wrapped_headers_and_full_license_files(spark):
    # The files and their notices are made up for the test; they license nothing here.
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() { return 0; }
"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
import os, sys, json
values = [json.loads(line) for line in sys.stdin if line.strip()]
"""
    headers = {
        "GPL-3.0": gpl, "GPL-2.0": gpl.replace("version 3", "version 2"), "MPL-2.0": mpl, "MIT": "// SPDX-License-Identifier: MIT\nlet x = 1;",
        "LGPL-2.1": "# SPDX-License-Identifier: LGPL-2.1-or-later\nx = 1", "Apache-2.0": "Some words come first.\nLicensed under the Apache\nLicense, Version 2.0.\nOthers follow here.",
    }
    rows = [(f"headers/{name}", text) for name, text in headers.items()]
    for name, text in licenses.TEXTS.items():
        wrapped = "\n\n".join(textwrap.fill(part, 66) for part in re.split(r"\n\s*\n", text))
        rows += [(f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + wrapped), (f"{name}/src/code.py", "x = 1")]
    rows += [(f"sources/{name}", f"/*\n{licenses.TEXTS[name]}\n*/\nint x;\n" + "int other(int value) { return value; }\n" * 50) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    wrong = [row for row in found if row.license != (row.path.split("/")[1] if row.path.startswith(("headers", "sources")) else row.path.split("/")[0])]
    assert len(found) == len(rows) and not wrong


def test_notices_over_any_number_of_lines(spark):
    """A notice with a word per line, in the midst of code, takes an unlimited search."""
    notice = "Permission is hereby\n" + "\n".join("granted, free of charge, to any person obtaining a copy of this software and associated documentation files".split())
    code = "\n".join(f"int value{n} = other{n};" for n in range(40))
    files = spark.createDataFrame([("a/code.c", f"{code}\n{notice}\n{code}")], "path string, text string")
    assert [row.license for most in (4, None) for row in licenses.scan_licenses(files, most_lines=most).collect()] == [None, "MIT"]


def test_mix_comes_near_its_targets(docs):
    mixed = mixing.mix_sources(docs, lambda sources: [n + 1 for n in range(len(sources))]).drop("pieces").collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(docs, lambda sources: [n + 1 for n in range(len(sources))]).drop("pieces").collect())
    assert len(mixed) == docs.count() and all(row.taken <= 3 * row.size for row in mixed)
    taken = Counter()
    for row in mixed:
        taken[row.target] += row.taken
    assert all(abs(total - target) <= max(64, 0.05 * target) for target, total in taken.items())
    assert mixing.targets({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}
    assert sorted(mixing.permute(np.arange(1000), 1000, 5)) == list(range(1000))


def test_shards_hold_what_they_drew(spark):
    """Each shard has its own draw of the sources, all shards are of one size, and together they are the mix."""
    rows = [(n % 50, " ".join(f"d{n}w{place}" for place in range(640)), "aa", f"s{n % 3}", 0) for n in range(90)] + [(None, None, None, None, 0), (1, "", "aa", "s1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1).withColumn("key", F.monotonically_increasing_id()).cache()
    weigh = lambda sources: [n + 1 for n in range(len(sources))]
    held, texts = Counter(), Counter()
    for row in mixing.shard_texts(docs, weigh, "key").collect():
        words = row.text.split()
        assert words[0].endswith(f"w{row.first}")
        held[row.shard, row.source] += len(words)
        texts.update(words)
    sizes = Counter()
    for (shard, _), words in held.items():
        sizes[shard] += words
    assert len(sizes) == mixing.SHARDS and max(sizes.values()) - min(sizes.values()) <= mixing.BLOCK_WORDS
    blocks = np.array([sum(held[shard, source] for shard in sizes) for source in ("s0", "s1", "s2")]) // mixing.BLOCK_WORDS
    drawn = mixing.draw_shards(np.append(blocks, 0), mixing.SHARDS, 7)
    assert {key: words // mixing.BLOCK_WORDS for key, words in held.items()} == {(shard, f"s{number}"): count for (shard, number), count in np.ndenumerate(drawn) if count}
    taken = {row.key: row.taken for row in mixing.mix_sources(docs, weigh, row_key="key").collect()}
    assert sum(taken.values()) == sum(texts.values()) and max(texts.values()) <= 3


def test_encoding_equals_the_library(docs):
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(TOKENIZER), texts_of(docs)
    for row in bpe.encode_and_decode(docs, TOKENIZER).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_workers_forget_texts_when_their_task_ends(docs):
    """Spark gives a worker tasks of other kinds next, which need the memory."""
    bpe.encode_and_decode(docs, TOKENIZER).collect()

    def remembered(batches):
        rows = sum(batch.num_rows for batch in batches)
        models = [one for one in gc.get_objects() if isinstance(one, bpe.BytePairModel)]
        chunks = sum(len(one.encoder.chunks) + len(one.words.new) + len(one.follows) for one in models)
        yield pa.RecordBatch.from_pydict({"rows": [rows], "models": [len(models)], "chunks": [chunks], "collects": [gc.isenabled()]})

    found = docs.select("doc_id").repartition(16).mapInArrow(remembered, "rows long, models long, chunks long, collects boolean").collect()
    assert any(row.models for row in found) and all(row.chunks == 0 and row.collects for row in found)


def test_host_rules(spark):
    good, bad = " ".join(f"w{n}" for n in range(60)), "a b c " * 30
    rows = [(n, good if n % 10 else bad, "fine") for n in range(40)] + [(100 + n, bad if n % 10 else good, "poor") for n in range(40)] + [(200, None, None), (201, good, None)]
    got = {row.doc_id: row for row in host_quality.judge_by_host(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert {key for key, row in got.items() if row.kept} == {n for n in range(40) if n % 10} | {201}
    assert (got[0].n_words, got[0].n_repeat_words, got[0].base_failed) == (90, 90, True) and not got[100].base_failed


def test_vector_search(spark):
    draw = np.random.default_rng(4)
    vectors = {n: draw.normal(size=20).round(1).tolist() for n in range(400)} | {400: [0.0] * 20, 401: [1e30] * 20}
    odd = [(500, None), (501, [float("nan")] * 20), (502, [None] * 20), (503, [1.0]), (504, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    whole = {key: [int(np.floor(256 * x)) for x in vector] for key, vector in vectors.items()}
    score = lambda one, other: max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(whole[one], whole[other]))))
    want = [(one, n + 1, key, -value) for one in whole if one % 50 == 0 for n, (value, key) in enumerate(sorted((-score(one, other), other) for other in whole if other != one)[:5])]
    assert [tuple(row) for row in vector_search.search(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()] == want


def test_bounds_rule_vectors_out(monkeypatch):
    """Exact products are made for few vectors, and the best are among them, also with scores from an earlier block."""
    draw, made = np.random.default_rng(5), []
    centres = draw.normal(size=(20, 64))
    vectors = np.floor(256 * (centres[np.arange(1000) % 20] + draw.normal(size=(1000, 64)) / 4))
    exact = vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda one, others: made.append(len(others)) or exact(one, others))
    ids, best = np.arange(1000), np.full((10, 5), vector_search.NO_SCORE)
    found = [vector_search.best_of_block(ids[:10], vectors[:10], ids[part], vectors[part], best) for part in (slice(0, 500), slice(500, 1000))]
    assert sum(made) < 0.2 * 10 * 1000
    got = [sorted((-score, other) for part in found for row, other, score in zip(*part) if row == query)[:5] for query in range(10)]
    assert got == [sorted((-int(vectors[query] @ vectors[other]), other) for other in ids if other != query)[:5] for query in range(10)]


def test_mixing_stage_keeps_rows_without_or_with_repeated_ids_apart(spark):
    rows = [(None if n % 2 else 7, " ".join(f"r{n}w{place}" for place in range(50 + n)), "aa", "s1", 0) for n in range(20)]
    mixed = [row.text.split() for row in corpus_pipeline.mix_by_weight(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    assert sorted(word for words in mixed for word in words) == sorted(word for row in rows for word in row[1].split())


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, docs, tmp_path, empty):
    """Rows without an id, repeated rows and columns with clashing names pass through all stages."""
    more = docs.union(spark.createDataFrame([(None, made_up_texts()[8], None, None, None), (12, made_up_texts()[4], "bb", "s1", 0)], SCHEMA))
    (more.limit(0) if empty else more).withColumns({"size": F.lit(1), "score": F.lit("x"), "hashes": F.lit(2), "rest": F.lit(3)}).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (len(found) == 0) if empty else (100 < len(found) < docs.count())
    assert all(row.n_tokens > 0 for row in found)


def test_characters_newer_than_the_tokenizer(spark):
    from tokenizers import Tokenizer

    draw = random.Random(8)
    odd = [chr(code) for code in (0x558, 0x58B, 0x88F, 0xC5C, 0xA7CF, 0x31350, 0x1E4D0, 0x300, 0x660)]
    texts = ["".join(draw.choices(["a", "'s", " ", "1", "\n", "é", *odd], k=30)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(TOKENIZER)
    got = {row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in bpe.encode_and_decode(rows, TOKENIZER).collect()}
    assert got == {number: library.encode(text, add_special_tokens=False).ids for number, text in enumerate(texts)}


def test_adverts_beside_a_short_article():
    advert = "<div class='ad'>" + "<p>Buy now, pay later, win a prize, and tell all your friends about it.</p>" * 9 + "</div>"
    assert Page(f"<html><body><article><p>Short news.</p></article>{advert}</body></html>").text() == "Short news."
    assert Page(f"<html><body><article><p>Short news.</p>{advert}</article></body></html>").text() == "Short news."
    wrapped = "<div class='content with-sidebar'><article><p>The news of the day, in full length, is here.</p></article></div>"
    assert Page(f"<html><body>{wrapped}</body></html>").text() == "The news of the day, in full length, is here."


def test_licences_beside_any_other_columns(spark):
    names = ("directory", "nearest", "own_license", "cosine", "above", "a.b")
    row = ("x/LICENSE", "Released under the MIT License.", *names)
    files = spark.createDataFrame([row, ("x/code.py", "pass", *names)], ["path", "text", *names])
    got = {found["path"]: found.asDict() for found in licenses.scan_licenses(files).collect()}
    assert {found["license"] for found in got.values()} == {"MIT"} and got["x/code.py"]["directory"] == "directory" and got["x/code.py"]["a.b"] == "a.b"


def test_unlike_documents_of_one_id_all_stay(spark):
    texts = made_up_texts(seed=9, count=10)[:3]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (2, texts[0])]
    docs = spark.createDataFrame([(key, text, "aa", "s", 1) for key, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(row.text for row in kept.collect()) == sorted(texts) and kept.columns == docs.columns

"""Corpus operators on small rows made up for these tests, against brute force where there is one."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logloom.llm import decontamination, embeddings, html_text, licenses, minhash, packing, url_filter

RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
         url_filter.Rule("allow", "www.example.com", "/en/")]


def words(seed: int, n: int) -> list[str]:
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n)]


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Big &amp; small</h1><p>First  <b>para</b>graph.<br><p>Short.<aside>See also</aside><p>Last one.
      <form><input><button>Send</button></form></article>
      <section id="comments"><article>Great post!</article></section><footer>&copy; me</footer></body>"""
    assert html_text.main_text(page) == "Big & small First paragraph. Short. Last one."


def test_main_text_without_an_article_element_and_of_odd_pages():
    body = "<p>" + "A long story. " * 20 + "</p><p>The end.</p>"
    page = f"<body><div class=menu>Home</div><div>{body}</div><footer>Imprint</footer>"
    assert html_text.main_text(page) == ("A long story. " * 20 + "The end.")
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<!-- open", '<a href="x')] == [""] * 5
    assert html_text.main_text("just text") == "just text"


def test_short_parts_of_a_page_without_an_article_element_are_kept():
    story = "A long story. " * 30
    page = (f"<body><div><p>Introduction.</p><div class=advert>Buy</div><p>{story}</p><form>Search</form>"
            "<section><h2>Short section</h2></section></div><footer>Imprint</footer>")
    assert html_text.main_text(page) == f"Introduction. {story}Short section"


def test_curated_rules_decide_and_mined_ones_fill_the_gaps(spark):
    urls = ["http://A.Example.com/en/1", "http://www.example.com/en/1", "http://x.com/de?q", "http://x.com?q=/", None, "nothing",
            "http://site.org/en/2"] + [f"http://s{i}.example.com/en/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = by_id(url_filter.judge_urls(pages, RULES), "page_id")
    assert [found[i]["rule"] for i in range(7)] == ["example.com/en/", "www.example.com/en/", "com/", None, None, None, None]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.com", "/en/1")
    assert (found[3]["host"], found[3]["path"]) == ("x.com", "")
    assert (found[4]["host"], found[4]["path"], found[4]["verdict"]) == ("", "", "allow")
    assert found[6]["verdict"] == "block"  # nearly all labelled URLs with "en" are blocked
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_a_repeated_url_does_not_shift_the_mined_rules(spark):
    urls = [f"http://s{i}.example.com/en/{i}" for i in range(40)] + ["http://shop.com/en/sale"] * 400 + ["http://site.org/en/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert by_id(url_filter.judge_urls(pages, RULES), "page_id")[440]["verdict"] == "block"


def test_tokens_that_always_occur_together_are_mined_as_one(spark):
    path = "-".join(f"word{chr(97 + k)}" for k in range(20))  # 2 ** 20 combinations of tokens
    urls = [f"http://example.com/en/{path}/{i}" for i in range(40)] + ["http://site.org/x/wordc", "http://site.org/x/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = by_id(url_filter.judge_urls(pages, RULES), "page_id")
    assert (found[40]["verdict"], found[41]["verdict"]) == ("block", "allow")
    tokens = [[f"t{k}" for k in range(20) if k != i % 20] for i in range(60)]  # never all together
    labelled = spark.createDataFrame([(t, "block", i) for i, t in enumerate(tokens)], "tokens array<string>, verdict string, _key long")
    mined = url_filter.mine_rules(labelled, max_tokens=4)
    assert 0 < len(mined.rules) <= 2 ** 4 / 0.01


def test_edited_test_items_are_found_and_other_texts_are_not(spark):
    item = words(1, 40)
    edited = list(item)
    edited[7], edited[22] = "changed", "also changed here"
    rows = [(1, " ".join(words(2, 300) + item + words(3, 50))), (2, " ".join(words(4, 80) + edited)),
            (3, " ".join(words(5, 400))), (4, None), (5, ""), (6, " ".join(item[:8])), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "")], "item_id long, text string")
    found = by_id(decontamination.find_test_items(docs, items))
    assert set(found) == {1, 2, None}
    assert found[1]["score"] == 1.0 and 0.8 < found[2]["score"] < 1.0
    assert decontamination.find_test_items(docs, items.limit(0)).count() == 0
    assert decontamination.find_test_items(docs.limit(0), items).count() == 0


def test_edited_copies_of_a_test_item_are_found_however_many_there_are(spark):
    item = words(1, 40)
    edited = [f"new{k}" if k % 5 == 4 else word for k, word in enumerate(item)]
    rows = [(0, " ".join(item))] + [(i, " ".join(words(i + 10, 50) + edited)) for i in range(1, 30)]
    rows += [(30, " ".join((words(9, 30) + item[:4]) * 40 + edited))]  # one seed throughout a long text
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = by_id(decontamination.find_test_items(docs, items))
    assert set(found) == set(range(31))
    assert found[0]["score"] == 1.0 and all(0.7 < found[i]["score"] < 0.75 for i in range(1, 31))


def test_test_items_found_equal_a_full_alignment(spark):
    rng = np.random.default_rng(2)
    items = [[f"w{k}" for k in rng.zipf(1.3, n) % 3000] for n in rng.integers(12, 60, 12)]
    texts = []
    for item in items:
        texts += [[f"new{k}" if k % every == every - 1 else word for k, word in enumerate(item)] for every in (2, 3, 4)]
        for share in (0.1, 0.2, 0.3, 0.4):  # words replaced, removed and put in at random
            kinds = rng.choice(4, len(item), p=[1 - share, share / 3, share / 3, share / 3])
            texts.append([w for word, kind in zip(item, kinds) for w in ([word], ["x"], [], [word, "y"])[kind]])
        texts.append(item[len(item) // 3:])
    texts = [[f"w{k}" for k in rng.zipf(1.3, 40) % 3000] + text for text in texts]
    hashed = decontamination.Items(pa.array([" ".join(t) for t in items + texts])).words
    expected = {(i, j): share for j in range(len(items))
                for i, share in enumerate(decontamination.align(hashed[j], hashed[len(items):])) if share >= 0.5}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_test_items(docs, table).collect()}
    assert len(expected) > 60 and found == expected


def test_alignment_matches_a_plain_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(20):
        a, b = rng.integers(1, 6, 12).astype(np.uint64), rng.integers(1, 6, 20).astype(np.uint64)
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.align(a, [b, b[:3]])[0] == h.max() / (2 * len(a))


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nReleased under the MIT License.\nMore."),
            (2, "licensed   under the Apache\nLicense, version 2.0"), (3, "You need a license to drive."), (4, None), (5, ""),
            (6, "This work is licensed under the GNU General Public License, version 3.")]
    found = licenses.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (6, "GPL-3.0")}


@pytest.mark.parametrize("text, licence", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
    ("See https://creativecommons.org/licenses/by-nc-nd/4.0/ for the terms.", "CC-BY-NC-ND-4.0"),
    ("Published under CC0 1.0 Universal.", "CC0-1.0"), ("Licensed under the MIT License.", "MIT"),
    ("Distributed under the MIT license. See LICENSE.", "MIT"), ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("made available under the terms of the Eclipse Public License, Version 2.0", "EPL-2.0")])
def test_common_short_notices(text, licence):
    wordings = [licenses.prepared(name, wording, 0.9) for name, wording in licenses.TEMPLATES]
    assert list(licenses.notices(f"Some words before. {text} And some after.", wordings, 0.9)) == [licence]


def test_full_texts_and_standard_headers_of_licences(spark):
    header = ("{0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} Public License "
              "as published by\n# the Free Software Foundation, either version {2} of the License, or\n# (at your option) any "
              "later version.\n# {0} is distributed in the hope that it will be useful.")
    full = {name: max((text for n, text in licenses.TEMPLATES if n == name), key=len)
            for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")}
    texts = {**{name: "Copyright (c) 2020 Someone\n" + text.replace("copyright holder nor", "Example Company nor")
                for name, text in full.items()},
             "GPL-3.0": header.format("This program", "General", 3), "GPL-2.0": header.format("Example", "General", 2),
             "LGPL-2.1": header.format("This library", "Lesser General", "2.1"),
             "AGPL-3.0": header.format("This program", "Affero General", 3),
             "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
             "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
                        "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = licenses.find_licences(docs).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == sorted((name, name) for name in texts)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))
    rows = np.vstack([centres, centres + rng.normal(size=centres.shape) * 0.1, centres + rng.normal(size=centres.shape) * 0.35,
                      centres[:20], rng.normal(size=(300, 32))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] + [1.0] * 31), (903, [None] + [1.0] * 31), (904, [1.0]), (None, None)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, vec array<double>")
    found = by_id(embeddings.near_duplicate_vectors(table, leaf_rows=64), "vec_id")
    assert len(found) == len(rows) + len(odd)
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    exact = by_id(embeddings.near_duplicate_vectors(table, leaf_rows=10_000), "vec_id")
    assert [exact[i]["n_links"] for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_near_vectors_is_counted_without_listing_its_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = np.vstack([rng.normal(size=32) + rng.normal(size=(500, 32)) * 0.2, rng.normal(size=(500, 32))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert near.sum() > 50_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, vec array<double>")
    sizes, save = [], embeddings.saved

    def counted(df, name):
        out = save(df, name)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(embeddings, "saved", counted)
    for options in ({"leaf_rows": 64}, {"leaf_rows": 2000, "block_rows": 150}):
        found = by_id(embeddings.near_duplicate_vectors(table, **options), "vec_id")
        links = np.array([found[i]["n_links"] for i in range(len(rows))])
        assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert links.tolist() == near.sum(axis=1).tolist()  # the second time, all rows are in one leaf
    assert max(sizes) < 10 * len(rows)


def test_near_duplicates_equal_brute_force(spark):
    base = words(7, 200)
    close, far = list(base), list(base)
    close[100] = "x"
    far[::10] = ["x"] * 20
    rows = [(4, " ".join(base)), (2, " ".join(close)), (3, " ".join(far)), (9, " ".join(base)), (5, None), (6, ""), (7, "a b")]
    found = by_id(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["group_id"] for i, r in found.items()} == {4: 2, 2: 2, 9: 2, 3: 3, 5: 5, 6: 6, 7: 7}
    assert {i for i, r in found.items() if not r["kept"]} == {4, 9}


def test_packed_pieces_fill_sequences_without_gaps(spark):
    lengths = np.random.default_rng(5).integers(1, 101, 500).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = packing.pack(pieces, 100, partition_rows=64).orderBy("sequence_id", "offset").toPandas()
    assert sorted(packed["doc_id"]) == list(range(500))
    ends = packed["offset"] + packed["length"]
    follows = packed["sequence_id"].duplicated()
    assert ends.max() <= 100 and (packed["offset"] == ends.shift().where(follows, 0)).all()
    bound = packing.lower_bound(np.array(lengths), np.ones(500, int), 100)
    assert bound <= packed["sequence_id"].nunique() <= bound * 1.03 + 1


def test_a_large_group_of_loose_copies_is_compared_whole_in_blocks(spark):
    rng, base = np.random.default_rng(5), words(8, 90)
    rows = []
    for i in range(120):  # edits in up to four places: many pairs lie on either side of the threshold
        text = list(base)
        for k in rng.choice(90, i % 5, replace=False):
            text[k] = f"edit{i}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(86)} for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(minhash.near_duplicates(docs, block_shingles=2000))
    assert [found[i]["group_id"] for i in range(len(rows))] == group


def test_the_pipeline_tells_rows_with_the_same_id_apart(spark, scratch):
    a, b, c, item = (" ".join(words(seed, 60)) for seed in (11, 12, 13, 14))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, c), (4, item), (4, "Another text."), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [
        (1, a), (2, b), (3, c), (4, item), (4, "Another text."), (5, None)]))
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_test_items(spark, kept, scratch)
    assert {tuple(row) for row in clean.collect()} == {(1, a), (2, b), (3, c), (4, "Another text."), (5, None)}

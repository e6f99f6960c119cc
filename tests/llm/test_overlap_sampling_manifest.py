"""Phrase index, importance resampling and Merkle manifest against brute force.  All rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quintal.llm import manifest, phrase_index, resampling
from quintal.llm.common import fresh_folder, numbered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, item string"


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Overlapping passages, odd texts, a repeated row and a column that clashes with the operators' own."""
    passage = " ".join(f"w{k % 17}é{k}" for k in range(60))
    texts = [passage, "Intro. " + passage.upper() + " end", " ".join(passage.split()[20:29]), " ".join(passage.split()[20:30]), None, "",
             "...", "a b c " * 5000, "One two, THREE", "three\ntwo one", "x" * 5000 + " y", "Kİ ſtraße ÀÉ", "w0é0 " * 30]
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", len(t or ""), "own") for k, t in enumerate(texts)]
    rows += [(100 + k, f"line {k}\nof {k % 7} words " * (k % 9), "de", "s1", None, "own") for k in range(60)]
    return rows + [rows[1], (None, "no id", None, "s2", 5, None)]


@pytest.fixture(scope="module")
def items(docs):
    passage = docs[0][1].split()
    return [(1, " ".join(passage[5:40])), (10, " ".join(passage[30:50])), (2, "one two three"), (3, None), (4, "!?"), (5, "a b c a b c a b c a b"),
            (2, "THREE two"), (7, "never seen here"), (8, "W0É0")]


def hits(text, items, width=10):
    """(words hit, items found) by trying every place."""
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        phrase = words(phrase)
        for at in range(max(1, len(phrase) - width + 1)) if phrase else ():
            window = phrase[at:at + width]
            for k in range(len(own) - len(window) + 1):
                if own[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_phrase_matches_equal_brute_force(spark, docs, items, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT_WORDS", 300)
    monkeypatch.setattr(phrase_index, "ITEMS_PER_FILE", 2)
    folder = fresh_folder(spark, "test-phrases")
    index = phrase_index.build_index(spark.createDataFrame(docs, DOCS).repartition(2), folder)
    found = phrase_index.phrase_matches(index, spark.createDataFrame(items, "item_id long, text string"), folder).collect()
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted({m["item"] for m in r.matches}))) for r in found)
    want = Counter()
    for doc in docs:
        n, hit, which = hits(doc[1], items)
        want[doc[0], n, hit, tuple(which)] += 1
    assert got == want
    matches = {(m["item"], m["first_word"], m["n_words"]) for r in found if r.doc_id == 0 for m in r.matches}
    assert {("1", 5, 35), ("10", 30, 20)} <= matches


def test_near_matches_are_the_shortest_spans(spark):
    docs = [(1, "three x two y one"), (2, "one two x x x x three"), (3, "one three"), (4, None), (5, "two one three one two")]
    folder = fresh_folder(spark, "test-near")
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"), folder)
    phrases = spark.createDataFrame([("a", "one two three"), ("b", None), ("c", "absent")], "item_id string, text string")
    found = phrase_index.near_matches(index, phrases, folder, reach=5).collect()
    assert {tuple(r) for r in found} == {(1, "a", 0, 5), (5, "a", 0, 3)}


def test_empty_tables_give_empty_results(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    folder = fresh_folder(spark, "test-empty")
    assert phrase_index.phrase_matches(phrase_index.build_index(docs, folder), items, folder).count() == 0
    assert resampling.resample(docs, items).count() == 0
    assert manifest.prove(spark.createDataFrame([], "group string, id long, leaf string, claimed string")).count() == 0


def test_run_hashes_are_checksums_of_the_runs():
    import numpy as np

    texts = [[b"a", b"b" * 63, b"c" * 64, b"d" * 5000, b"e"], [], [b"f"], [b"g", b"h"]]
    flat, owner = [w for t in texts for w in t], np.repeat(np.arange(4), [len(t) for t in texts])
    for n, (first, hashes) in enumerate(resampling.run_hashes(flat, owner, 3), start=1):
        want = [zlib.crc32(b" ".join(t[k:k + n])) for t in texts for k in range(len(t) - n + 1)]
        assert hashes.tolist() == want and len(first) == len(want)


def test_resampling_equals_brute_force(spark, docs, items):
    def runs(text):
        own = words(text)
        return [zlib.crc32(" ".join(own[k:k + n]).encode()) % 10_000 for n in (1, 2) for k in range(len(own) - n + 1)]

    s, t = (Counter(b for text in texts for b in runs(text)) for texts in ([d[1] for d in docs], [i[1] for i in items]))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    want = []
    for doc, text, *_ in docs:
        own = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in own) // len(own) if own else 0
        h = int(sha(f"7:{'' if doc is None else doc}")[:8], 16)
        want.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text)) >= 20])
    drawn = sorted((w for w in want if w[4]), key=lambda w: (-w[3], w[0]))
    drawn = {id(w): k for k, w in enumerate(drawn[:len(drawn) * 25 // 100], start=1)}
    got = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, got.collect())) == Counter((*w[:4], drawn.get(id(w))) for w in want)


def reduce_tree(nodes, levels=None):
    """All levels of a tree, the leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, at):
    for level in levels[:-1]:
        first = at - at % 3
        yield level[first:at], level[at + 1:first + 3]
        at //= 3


def test_manifest_equals_a_tree_built_in_one_piece(spark):
    groups = {None: [5], "": [1, 2], "a": [-70, -1, 0, 3, 64, 64, 64, 1 << 40], "b": list(range(0, 3 * (manifest.SLOTS + 400), 3)), "é": [None, 7, 7]}
    groups |= {f"g{k:02}": [k] for k in range(12)}
    leaves = [(g, i, sha(f"{g}{i}{k % 2}"), sha("other") if k % 3 == 0 else sha(f"{g}{i}{k % 2}"))
              for g, ids in groups.items() for k, i in enumerate(ids)]
    ordered = {g: sorted((x for x in leaves if x[0] == g), key=lambda x: (x[1] is not None, x[1] or 0, x[2])) for g in groups}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: reduce_tree([x[2] for x in ordered[g]]) for g in groups}
    over = reduce_tree([trees[g][-1][0] for g in names])
    want = Counter()
    for place, g in enumerate(names):
        for at, (_, i, leaf, claimed) in enumerate(ordered[g]):
            siblings = [*path(trees[g], at), *path(over, place)]
            for left, right in siblings:
                claimed = sha("".join([*left, claimed, *right]))
            proof = sha("".join("".join(left + right) for left, right in siblings))
            want[i, leaf, trees[g][-1][0], over[-1][0], proof, claimed] += 1
    got = manifest.prove(spark.createDataFrame(leaves, "group string, id long, leaf string, claimed string").repartition(4))
    result = Counter(map(tuple, got.collect()))
    # Copies of one id and leaf may swap places, so their proofs are compared as a set of places.
    assert result.total() == want.total() and {r[:4] for r in result} == {w[:4] for w in want}
    copies = Counter((i, leaf) for _, i, leaf, _ in leaves)
    assert all(result[w] == 1 for w in want if copies[w[:2]] == 1)


def test_rows_are_numbered_in_order_whatever_their_spread(spark):
    df = spark.range(2000).selectExpr("id", "if(id % 3 = 0, 7, id % 11) as k").repartition(5)
    got = numbered(df, ["k", "id"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 2001)) and [(r.k, r.id) for r in got] == sorted((r.k, r.id) for r in got)


def test_row_digest_tells_null_from_text(spark):
    got = spark.createDataFrame([("é", None, 12)], "a string, b string, c long").select(
        manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == sha("2:é-2:12")

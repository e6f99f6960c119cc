"""Text operators on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quintal.llm import packing, quality, similar_texts, streaming_bpe, surrogates, token_store, toxicity
from quintal.llm.common import fresh_folder
from quintal.llm.word_ids import default_tokenizer

LONG = "quiet harbour lights " * 3000
ODD = [(1, None), (2, ""), (3, "Plain words, here."), (4, "Plain words, here."), (5, LONG), (6, "ÀÉ ΑΣ <|endoftext|> \t x\x1cy 12!!"), (7, " \n ")]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, and columns named like the operators' own."""
    return spark.createDataFrame([(*row, 9.0, "x") for row in ODD], "doc_id long, text string, score double, class_id string")


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(default_tokenizer())
    return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in ODD}


def test_bpe_equals_the_library(odd, expected):
    path = default_tokenizer()
    ids = {r.doc_id: list(r.ids) for r in streaming_bpe.encode_documents(odd, path).collect()}
    assert ids == expected
    library = Tokenizer.from_file(path)
    texts = streaming_bpe.decode_documents(streaming_bpe.encode_documents(odd, path), path, ids="ids").collect()
    assert {r.doc_id: r.text for r in texts} == {i: library.decode(x, skip_special_tokens=False) for i, x in expected.items()}


def test_lookahead_settles_tokens_of_endless_words():
    table = streaming_bpe.codec(default_tokenizer()).table
    draw = np.random.default_rng(0)
    for _ in range(20):
        word = "".join(draw.choice(list("aeinrsth"), 1500))
        stream = streaming_bpe.Transducer(table, block=int(draw.integers(1, 40)))
        assert [*stream.feed(word), *stream.close()] == table.merge([*word[:-1], word[-1] + "</w>"])


def test_digests_are_fed_as_tokens_appear():
    codec = streaming_bpe.codec(default_tokenizer())
    library = Tokenizer.from_file(default_tokenizer())
    for text in (LONG + "a" * 300 + " é漢" * 200, "漢" * 100 + "!?", "", " ", *(text or "" for _, text in ODD)):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert codec.round_trip(text) == (len(ids), *digests)
    peaks = []
    for times in (10, 100):
        text = LONG * times
        tracemalloc.start()
        codec.round_trip(text)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_token_store_finds_every_document(spark, odd, expected):
    folder = fresh_folder(spark, "test-store")
    repeated = odd.union(odd.where("doc_id = 3"))
    token_store.write_store(repeated, folder, default_tokenizer())
    rows = token_store.read_documents(spark, folder, token_store.keys_with_copies(repeated)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [1, 2, 3, 3, 4, 5, 6, 7]
    start = 0
    for r in rows:
        ids = [*expected[r.doc_id], 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    absent = spark.createDataFrame([(12345,)], "doc_id long")
    assert token_store.read_documents(spark, folder, absent).count() == 0


def test_packing_respects_every_capacity(odd, expected):
    capacity = packing.Capacity(tokens=512, documents=3)
    rows = packing.pack_documents(odd, capacity=capacity).toPandas()
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) + 1 for i, x in expected.items()}
    per = rows.groupby("sequence_id")["length"].agg(["sum", "count"])
    assert per["sum"].max() <= 512 and per["count"].max() <= 3
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_is_close_to_the_lower_bound(rule):
    lengths = np.random.default_rng(5).integers(1, 400, 3000)
    sequence = packing.best_fit(lengths, packing.Capacity(1000), rule=rule)
    assert np.bincount(sequence, lengths).max() <= 1000
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 1000 + 1


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", "two words", "Two  words"]
    for _ in range(15):
        base = list(draw.choice(words, 80))
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 6):
            copy = list(base)
            for k in draw.integers(0, 80, changes):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else None for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    rows = similar_texts.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.links for r in rows} == {i: len(x) for i, x in enumerate(near)}
    of = {r.doc_id: r.class_id for r in rows}
    assert all(of[i] == of[j] for i, x in enumerate(near) for j in x)


def test_prefixes_are_shortened_until_enough_links_are_expected():
    near = np.zeros(similar_texts.STEPS + 1)
    assert similar_texts.prefix_length(near, similar_texts.DEPTH) == 5  # nothing known: 0.9997 of pairs at the threshold meet
    near[-1] = 1000  # all but equal texts
    assert similar_texts.prefix_length(near, similar_texts.DEPTH) == similar_texts.DEPTH
    near[0] = 500
    lengths = [similar_texts.prefix_length(near, n) for n in (8, 7, 6, 5)]
    assert lengths == [6, 6, 6, 5]


def test_copies_of_a_later_original_share_its_class(spark):
    words = [f"word{k}" for k in range(64)]
    copies = [" ".join("changed" if k == at else x for k, x in enumerate(words)) for at in (20, 40)]  # 0.71 alike
    docs = spark.createDataFrame([*enumerate([*copies, " ".join(words)], 1)], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.links) for r in similar_texts.similar_groups(docs).collect()} == {(1, 1, 1), (2, 1, 1), (3, 1, 2)}
    assert [r.doc_id for r in similar_texts.keep_one_of_each(docs).collect()] == [1]


def test_classifiers_learn_and_survive_odd_rows(spark, odd):
    draw = np.random.default_rng(2)
    plain = [f"{' '.join(draw.choice(['river', 'stone', 'cloud', 'amber', 'field'], 30))}" for _ in range(120)]
    bad = [x if k % 2 else x.replace(" ", "### ") for k, x in enumerate(plain)]
    rude = [x if k % 2 else x + " blockhead" for k, x in enumerate(plain)]  # a harmless stand-in for abuse
    y = np.arange(120) % 2
    network = quality.fit(bad, y, 0.5)
    assert np.mean([(network(x) >= 0.5) == k for x, k in zip(bad, y)]) > 0.95
    counts = toxicity.letter_trigrams(spark.createDataFrame([(x,) for x in rude], "text string"))
    model = toxicity.fit(rude, 1 - y, 0.5, toxicity.Deobfuscator(counts))
    assert model(plain[0] + " bl0ckhe4d") > 0.5 > model(plain[0])
    assert model(plain[0] + " b l o c k h e a d") > 0.5
    kept = toxicity.drop_toxic(quality.keep_good(odd, network, 0.0), model, 1.1)
    assert kept.columns == odd.columns and kept.count() == len(ODD)


def test_disguised_words_are_read_whole(spark):
    texts = ["he is a loser and they are losers", "what a pity, a river", "an idiot is a fool"] * 5  # made up for the test
    restore = toxicity.Deobfuscator(toxicity.letter_trigrams(spark.createDataFrame([(x,) for x in texts], "text string")))
    restore.learn_words(texts)
    assert restore("a l o s e r") == "a loser"
    assert restore("h e i s a n i d i o t") == "he is an idiot"
    assert restore("l0s3r5") == "losers"
    assert restore("idiiot") == restore("idiot!!") == "idiot"
    assert restore("p i t y") == "pity"
    for disguised in ("i_d_i_o_t", "1 d i o t", "i d ! o t", "i   d   i   o   t", "i/d/i/o/t", "id*ot", "i**ot", "іdіоt", "і d і о t", "ＩＤＩＯＴ"):
        assert restore(disguised) == "idiot", disguised
    assert [restore(x) for x in ("3 4 5 6 pears", "x*y", "река")] == ["pears", "x y", "река"]  # no disguises


def test_surrogates_keep_kind_identity_and_distinctness(spark):
    text = 'Mrs Anna Lund, +1 (201) 555-0100, a.b@site.example.org, 10.1.2.3, 4539578763621486, token = "0123456789abcdef0123456789abcdef"'
    rows = [(1, text), (2, text), (3, None), (4, ""), (5, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = {r.doc_id: r for r in surrogates.pseudonymise(docs, "k", count="found").collect()}
    assert made[1].text == made[2].text and made[1].found == 6
    assert (made[3].text, made[4].text, made[5].text) == (None, "", "nothing here")
    assert not any(x in made[1].text for x in ("Anna Lund", "555-0100", "a.b@", "10.1.2.3", "4539578763621486", "0123456789abcdef"))
    card = re.search(r"\b\d{16}\b", made[1].text)[0]
    assert surrogates._check_digit(card[:-1]) == int(card[-1])
    own = surrogates.Surrogates("k")
    assert len({own.phone(f"+1 (201) 555-{k:04}") for k in range(3000)}) == 3000
    many = spark.createDataFrame([(f"10.0.{k % 250}.{k // 250} or {k:013}",) for k in range(2000)], "text string")
    assert surrogates.collisions(surrogates.entity_table(many)).count() == 0


def test_every_mention_of_a_name_is_replaced():
    own = surrogates.Surrogates("k")  # the names are made up for the test
    for text in ("Mrs Martin", "Frau Peter", "Mrs Clara Martin"):
        assert not set(text.split()[1:]) & set(own.replace(text)[0].split())
    made, count = own.replace("Mr Karl Weber left. Weber said: write to Weber@site.example.org, or ask Karl Weber.")
    first, last = re.match(r"Mr (\w+) (\w+) left", made).groups()
    assert "Weber" not in made and f"{last} said" in made and made.endswith(f"ask {first} {last}.") and count == 4


def test_names_and_numbers_of_many_forms_are_replaced():
    own = surrogates.Surrogates("k")  # all entities are made up for the test
    found = ["Dr. Helena Costa", "John Smith", "DE89 3704 0044 0532 0130 00", "123-45-6789", "2001:db8::ff00:42:8329", "020 7946 0958", "Mrs Olivia Brown"]
    made = [own.replace(f"By {x}, today.") for x in found]
    assert all(count == 1 and not set(re.split("[ :-]", x)[-2:]) & set(re.split("[ ,:-]", text)) for x, (text, count) in zip(found, made))
    account = re.search("DE[0-9 ]+", made[2][0])[0].strip().replace(" ", "")
    assert int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1
    women = surrogates.GIVEN_NAMES["latin", "f"]
    assert re.search(r"Mrs (\w+)", made[6][0])[1] in women and re.search(r"Dr\. (\w+)", made[0][0])[1] in women
    assert own.replace("It costs 12:30:45 or 10-20-30, says the City Council.")[1] == 0


def test_no_text_is_its_own_surrogate_and_none_is_shared():
    own = surrogates.Surrogates("k")
    names = [a + b for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"] + ["A", "B", "E"]
    made = [own.name(x) for x in names]
    assert len(set(made)) == len(names) and not any(a == b for a, b in zip(names, made))


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts.similar_groups(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert surrogates.pseudonymise(empty).count() == 0
    folder = fresh_folder(spark, "test-store")
    token_store.write_store(empty, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_store.read_documents(spark, folder, empty).count() == 0

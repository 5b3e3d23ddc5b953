"""Corpus operators on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.llm import exact_duplicates as exact
from starwright.llm import similarity_join as similarity
from starwright.llm.chat import expand_examples, format_conversations, read_back
from starwright.llm.decontamination import benchmark_matches, drop_contaminated
from starwright.llm.packing import pack
from starwright.llm.privacy import sanitise
from starwright.llm.quality import quality_scores, train_quality
from starwright.llm.repeated_passages import remove_repeated_passages
from starwright.llm.sharding import communication_matrix, shard_rows
from starwright.llm.similarity_join import near_duplicates, shingle_sets, tile_keys
from starwright.llm.toxicity import segments, toxicity_scores, train_toxicity

# "print" and "found" clash with columns the operators use themselves.
SCHEMA = "doc_id long, text string, source string, print string, found string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    near = base.split()
    near[50] = "changed"
    passage = words(2, 30)
    return {
        1: base, 2: base.replace(" ", "\n "), 3: " ".join(near), 4: None, 5: "", 6: " \t", 7: "one two",
        8: "One two", 9: words(3, 40) + " " + passage, 10: passage + " " + words(4, 40), 11: "the " * 60, 12: words(5, 30_000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


@pytest.mark.parametrize("primes", [exact.PRIMES, (2, 3)])
def test_exact_duplicates(docs, texts, primes):
    """Weak fingerprints make different texts collide; the comparison tells them apart."""
    got = {r.doc_id: r for r in exact.exact_duplicates(docs, primes).collect()}
    for i, text in texts.items():
        same = [j for j in texts if "".join(split(texts[j])) == "".join(split(text))]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(same), i == keep)


def test_fingerprints_of_pieces_combine():
    prime = exact.PRIMES[0]
    weights = {prime: exact._powers(prime)}
    a, b = b"abc" * 50_000, b"xyz" * 70_000
    whole, left, right = (exact.fingerprint(x, weights) >> 32 for x in (a + b, a, b))
    assert exact.combine(left, right, len(b), prime) == whole


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == {i: {2: 1, 3: 1, 8: 7}.get(i, i) for i in got}
    assert [got[i].n_shingles for i in (4, 5, 6, 7, 11)] == [0, 0, 0, 1, 1]


def test_short_similar_texts_share_enough_tiles():
    for seed in range(2000):
        text = words(seed, 9)
        tiles = []
        for grams in shingle_sets(pa.array([text, text.rsplit(" ", 1)[0]]), 4):
            keys, bands = tile_keys(grams, 80)
            tiles.append(dict(zip(keys.tolist(), bands.tolist())))
        shared = [(a >> 40, a % (1 << 40), tiles[1][key] % (1 << 40)) for key, a in tiles[0].items() if key in tiles[1]]
        assert any(sum(x[0] == band for x in shared) >= max(a, b) for band, a, b in shared)


def test_common_openings_make_no_candidates(spark, monkeypatch):
    groups = []

    def watched(edges):
        groups.append(components(edges))
        return groups[-1]

    components = similarity.connected_components
    monkeypatch.setattr(similarity, "connected_components", watched)
    # Pairs of similar texts; all of them open with the same words.
    opening, rows = words(1, 12), []
    for i in range(60):
        own = words(100 + i, 60)
        rows += [(2 * i, f"{opening} {own}"), (2 * i + 1, f"{opening} {own} end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}
    assert max(r["count"] for r in groups[0].groupBy("component").count().collect()) < 10


def test_small_sets_share_no_tile_without_a_common_element():
    tiles = [set(tile_keys(next(shingle_sets(pa.array([text]), 4)), 80)[0].tolist()) for text in ("a b c d e", "f g h i j", "k l")]
    assert not tiles[0] & tiles[1] and not tiles[0] & tiles[2]


def test_every_link_counts(spark):
    rng, base, rows = random.Random(7), words(1, 40).split(), []
    for i in range(700):
        own = list(base)
        for k in rng.sample(range(40), rng.randrange(3)):
            own[k] = rng.choice("xyz")
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(36)} for _, t in rows]
    expected = {i: sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(map(frozenset, sets))) > 256 and {r.doc_id: r.n_links for r in got} == expected


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        own = split(text)
        gone = set()
        for k in range(len(own) - 19):
            key = tuple(own[k : k + 20])
            gone |= set(range(k, k + 20)) if key in seen else set()
            seen.add(key)
        expected[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()} == expected


def test_benchmark_matches(spark, texts):
    item = texts[9].split()[-30:]
    edited = item[:1] + ["changed"] + item[2:]
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(edited)), (3, "too short"), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in benchmark_matches(docs, items).collect()}
    assert got[9, 1] == (1.0, 40) and got[10, 1] == (1.0, 0)
    assert set(got) == {(9, 1), (10, 1), (9, 2), (10, 2)}


def best_window(text, item):
    """Similarity, place and length of the best item-sized window, by trying every one."""
    runs = lambda t: [tuple(split(t.lower())[i : i + 5]) for i in range(len(split(t)) - 4)]
    here, wanted = runs(text), runs(item)
    found = []
    for start in range(1 - len(wanted), len(here)):
        window = here[max(start, 0) : start + len(wanted)]
        common = (Counter(window) & Counter(wanted)).total()
        found.append((common / (len(window) + len(wanted) - common), -max(start, 0), len(window) + 4))
    best = max(found, default=(0, 0, 0))
    return (round(best[0], 9), -best[1], best[2])


def test_benchmark_matches_are_those_of_every_window(spark):
    rng = random.Random(7)
    items = {i: words(100 + i, n) for i, n in enumerate([5, 12, 60, 60, 110])}
    items[5] = "which of these is right " + words(105, 40)
    items[6] = "which of these is right " + words(106, 40)
    items[7] = "again and " * 20
    docs = {}
    for at, (i, text) in enumerate(items.items()):
        own = text.split()
        half = len(own) // 2
        edited = list(own)
        for _ in range(len(own) // 50):
            edited[rng.randrange(len(own))] = "other"
        for k, passage in enumerate((own, own[half:] + own[:half], edited, own[3:], own[: len(own) - 4])):
            docs[10 * at + k] = " ".join([words(200 + at, 30), *passage, words(300 + k, 30)])
        docs[10 * at + 8] = " ".join(own[2:]) + " " + words(400, 9)
        docs[10 * at + 9] = words(401, 9) + " " + " ".join(own[:-2])
    wanted = {(d, i): best_window(text, item) for d, text in docs.items() for i, item in items.items()}
    wanted = {k: v for k, v in wanted.items() if v[0] >= 0.8}
    found = benchmark_matches(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word, r.n_words) for r in found.collect()} == wanted
    assert (21, 2) in wanted  # halves swapped


def test_contaminated_rows_go_whatever_their_ids(spark):
    item = words(8, 30)
    rows = [(1, item, "a"), (1, "kept, though it shares an id", "b"), (None, item, "c"), (None, None, "d"), (2, item, "e"), (2, item, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(r.key for r in left.collect()) == ["b", "d", "f"]


def test_sanitise(spark):
    # Made-up contact data.
    rows = [(1, "write to ann@example.com, or +1 (555) 010-9999"), (2, "card 4111 1111 1111 1111 at 10.0.0.300 and 10.0.0.3"), (3, None), (4, "a@b.c_d@e.f")]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].sanitised == "write to [email], or [phone]"
    assert got[2].sanitised == "card [card] at 10.0.0.300 and [ip]"
    assert [s.value for s in got[4].spans] == ["a@b.c", "_d@e.f"] and got[3].sanitised == ""


def test_terms_that_give_an_entity_away(spark):
    # Made-up: one name always stands beside one address.
    rows = [(i, f"{words(i, 12)} Quillfeather q@example.com {words(i + 100, 12)}") for i in range(5)] + [(i, words(i, 20)) for i in range(10, 60)]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quillfeather" not in r.sanitised for r in got.values())
    assert not any(got[i].spans for i in range(10, 60))


def test_terms_of_rare_entities(spark):
    # Made-up: names of addresses found in one or two documents, short, in quotes or far off, and copies of a text.
    far = words(1, 40)
    rows = [(1, f'"Bo" {far} bo@example.com {far}'), (2, f"(Quillfeather) {far} q@example.com"), (3, f"{words(2, 40)} q@example.com, Quillfeather")]
    rows += [(i, f"{far} {words(i, 20)}") for i in range(10, 200)] + [(i, f"{far} copied") for i in range(200, 300)]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].sanitised == f'"[term]" {far} [email] {far}' and got[2].sanitised == f"([term]) {far} [email]"
    assert got[3].sanitised.endswith(" [email], [term]") and got[200].sanitised == f"{far} copied"


def test_terms_found_elsewhere_stay_in_a_large_corpus(spark):
    # Made-up address; "ledger" stands beside it once and once without it.
    texts = ["ledger of ann.example@mail.test", "a ledger"] + [f"plain{i} words" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.sanitised for r in sanitise(docs).where("doc_id < 2").collect()}
    assert found[0].startswith("ledger ") and found[1] == "a ledger"


def test_long_contact_lists(spark):
    # Made-up addresses and numbers.
    lines = [f"Nam\u00e9 {i} person{i}@mail.test 10.0.{i % 300}.7 +49 (30) {1000000 + i}" for i in range(20_000)]
    text = "\n".join(lines)
    row = sanitise(spark.createDataFrame([(1, text), (2, text[:9000].replace("\n", " "))], "doc_id long, text string")).where("doc_id = 1").first()
    emails = [(m.start(), m.end()) for m in re.finditer(r"person\d+@mail\.test", text)]
    assert [(s.start, s.end) for s in row.spans if s.kind == 0] == emails
    assert sum(s.kind == 1 for s in row.spans) == sum(i % 300 < 256 for i in range(20_000))
    assert all(text[s.start : s.end] == s.value for s in row.spans)
    assert row.sanitised.count("[email]") == 20_000 and row.sanitised.count("\n") == 19_999


def test_chat_round_trip(spark):
    # Made-up turns, some with control strings and escapes.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|x|> <|"), (1, 2, "assistant", None), (2, 0, None, "a\nb"), (2, None, "a\nb", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = format_conversations(df)
    got = {r.conv_id: r for r in read_back(made).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", "")]
    assert got[1].targets == [turns[1][3], ""] and got[2].targets == []
    assert [(t.role, t.text) for t in got[2].turns] == [("a\nb", ""), ("", "a\nb")]
    examples = expand_examples(made).collect()
    assert len(examples) == 2 and all(e.prompt.endswith("<|im_start|>assistant\n") for e in examples)


def test_every_assistant_turn_is_an_example_with_its_context(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "assistant", "f")]
    rows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "example").collect()
    said = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in turns]
    assert [r.text for r in rows] == ["".join(said[:2]), "".join(said[:4]), "".join(said[:5]), said[5]]
    assert [r.target_start and r.text[r.target_start : r.target_start + r.target_chars] for r in rows] == ["b", "d", None, "f"]
    assert [r.complete for r in rows] == [False, False, True, True]


def test_shards(spark, docs):
    many = docs.unionByName(docs).crossJoin(spark.range(7).select(F.lit(1).alias("one")))
    rows = shard_rows(many, 5).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert sum(map(len, sizes)) == len(rows) == 168 and all(s == list(range(len(s))) and len(s) in (33, 34) for s in sizes)
    matrix = communication_matrix([10, 0, 25], 4, 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 25] and matrix.sum(axis=0).tolist() == [9, 9, 9, 8]


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack(docs, path, length=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [int.from_bytes(x[k : k + 4], "little") for x in (r.ids for r in own) for k in range(0, len(x), 4)]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n == 256 for s, n in filled.items() if s != max(filled))


def test_segments():
    assert segments(*map(__import__("numpy").array, ([3, 5, 100], [4.0, 4.0, 2.0]))) == [(3, 6, pytest.approx(7.9)), (100, 101, pytest.approx(2.0))]


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts: label 0 of quality repeats one word, toxic ones hold an insult.
    rows = [(i, words(i, 60) if i % 3 else "word " * 60, int(i % 3 > 0), 0) for i in range(300)]
    rows += [(i, words(i, 30) + " nitwit " + words(i + 1, 30), 1, 1) for i in range(300, 400)] + [(400, None, None, None), (401, "", 1, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")
    for scores, label in ((quality_scores(docs, train_quality(docs, labels)), "quality"), (toxicity_scores(docs, train_toxicity(docs, labels)), "toxic")):
        known = scores.join(labels, "doc_id").where("doc_id < 400 and crc32(string(doc_id)) % 4 = 2").collect()
        assert scores.count() == 402 and len(known) > 50
        assert sum((r.score > 0.5) == (r[label] == 1) for r in known) > 0.95 * len(known)


def test_empty_tables(spark, empty):
    for df in (exact.exact_duplicates(empty), near_duplicates(empty), remove_repeated_passages(empty), sanitise(empty), shard_rows(empty, 3),
               pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), benchmark_matches(empty, spark.createDataFrame([], "item_id long, text string"))):
        assert df.count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_scores(empty, train_quality(empty, labels)).count() == toxicity_scores(empty, train_toxicity(empty, labels)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Made-up near copies of one text: the same links whether one task compares them or many do."""
    rng, base = random.Random(9), words(8, 200).split()
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (7, rows[7][1]), (90, rows[3][1])], "doc_id long, text string")
    whole = sorted(tuple(r) for r in similarity.near_duplicates(docs).collect())
    monkeypatch.setattr(similarity, "GROUP", 7)
    assert sorted(tuple(r) for r in similarity.near_duplicates(docs).collect()) == whole
    assert max(r[3] for r in whole) > 20


@pytest.mark.parametrize("drop", [exact.drop_exact_duplicates, similarity.drop_near_duplicates])
def test_rows_are_dropped_one_by_one(spark, drop):
    """Copies under one id, under no id, and a different text that shares the id of a copy."""
    one, other = words(1, 50), words(2, 50)
    rows = [(1, one, 0), (1, one, 0), (None, one, 1), (2, one, 2), (2, other, 3), (None, other, 4), (5, words(3, 50), 5), (None, None, 6)]
    got = drop(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert got.columns == ["doc_id", "text", "row"]
    assert sorted(r.row for r in got.collect()) == [0, 3, 5, 6]


def test_passages_go_beside_rows_without_an_id(spark):
    passage = words(6, 30)
    rows = [(i, f"{words(20 + i, 15)} {passage}") for i in range(1, 5)] + [(None, passage), (None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in got if r.doc_id} == {1: 0, 2: 30, 3: 30, 4: 30}
    assert [r.n_removed for r in got if r.doc_id is None] == [0, 0]

"""Near duplicates and benchmark items against brute force."""

import random
import re
from itertools import combinations

from quarry.llm import components, decontamination, near_duplicates
from quarry.llm.text import word_hashes
from tests.llm.conftest import prose


def _sets(texts):
    out = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        out[key] = runs or ({tuple(words)} if words else set())
    return out


def _parts(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts, key = {}, 0
    for base in range(12):
        words = prose(base, 80).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            texts[key] = " ".join(copy)
            key += 1
    texts |= {900: None, 901: "", 902: "short text", 903: "Short  TEXT"}
    sets = _sets(texts)
    links = [
        (a, b)
        for a, b in combinations(texts, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    low = _parts(texts, links)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == low
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_copies_among_many_texts_with_a_common_part(spark):
    rng = random.Random(8)
    licence = " ".join(f"term{i}" for i in range(88))
    texts = {i: f"{licence} {' '.join(f'w{rng.randrange(10**6)}' for _ in range(16))}" for i in range(1000)}
    for i in range(12):  # 87 of 113 shingles in common, where other texts have 84 of 116
        texts[2000 + i] = texts[700 + i].rsplit(" ", 13)[0] + "".join(f" x{i}y{k}" for k in range(13))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    linked = {r.doc_id: r.component_id for r in rows if r.doc_id != r.component_id}
    assert linked == {2000 + i: 700 + i for i in range(12)}


def test_many_pairs_with_a_long_common_text_are_all_linked(spark):
    rng = random.Random(4)
    common = " ".join(f"term{i}" for i in range(88))
    texts = {}
    for i in range(400):
        own = [f"w{rng.randrange(10**6)}" for _ in range(26)]
        texts[i] = f"{common} {' '.join(own)}"
        texts[1000 + i] = f"{common} {' '.join(own[:-3])} x{i} y{i} z{i}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k % 1000 for k in texts}


def test_shingles_of_all_texts_are_counted(spark):
    texts = spark.range(30_000).selectExpr("concat('one two three four five', if(id % 3 = 0, ' six', '')) as text")
    counts = near_duplicates.slot_counts(texts)
    assert sorted(counts[counts > 0]) == [10_000, 30_000]


def test_signatures_of_short_similar_texts_are_close():
    for i in range(3000):
        text = " ".join(f"w{i}x{k}" for k in range(7))
        *_, one, two = near_duplicates._sketches([text, f"{text} more"])
        gap = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in (one, two))
        assert gap <= near_duplicates.SIGNATURE_GAP


def test_odd_documents(odd_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {(r.u, r.v) for r in got} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_items_with_edits_are_found(spark, odd_docs):
    items = {i: prose(50 + i, 25 + i) for i in range(20)}
    rows = []
    for i, text in items.items():
        words = text.split()
        words[5], words[14:15] = "changed", []
        rows.append((i, f"{prose(200 + i, 30)} {' '.join(words)} {prose(300 + i, 30)}"))
        rows.append((100 + i, prose(400 + i, 90)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([*items.items(), (77, None), (78, "too short")], "item_id long, text string")
    found = decontamination.find_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id == r.item_id} == {(i, i) for i in items}
    assert all(r.doc_id < 100 and r.edits <= 2 for r in found if r.doc_id == r.item_id)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()} == {100 + i for i in items}
    assert decontamination.drop_contaminated(odd_docs, table).count() == odd_docs.count()
    assert decontamination.find_items(odd_docs, table.limit(0)).count() == 0


def test_long_items_with_many_edits_are_found():
    rng = random.Random(2)
    for length, edits in ((30, 6), (60, 12), (120, 24), (400, 80)):
        found = 0
        for t in range(20):
            words = [f"t{t}w{i}" for i in range(length)]
            items = decontamination.Items.of([7], [" ".join(words)])
            for at in sorted(rng.sample(range(length), edits), reverse=True):
                words[at : at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
            text = f"{prose(t, 40)} {' '.join(words)} {prose(t + 1, 40)}"
            hits = list(items.search(*word_hashes(["before", text])))
            found += bool(hits)
            assert all(doc == 1 and abs(at - 40) <= edits and distance <= edits for doc, _, at, distance in hits)
        assert found >= 19


def test_short_items_are_found_exactly(spark):
    items = spark.createDataFrame([(1, "one two THREE"), (2, "yes"), (3, "a b c d e f g"), (4, " ")], "item_id long, text string")
    texts = ["zero One  two three", "one two four three", "yes", "yes no", "x a b c d e f g", "a b c d e f", "one two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.position, r.edits) for r in decontamination.find_items(docs, items).collect()}
    assert got == {(0, 1, 1, 0), (2, 2, 0, 0), (4, 3, 1, 0)}

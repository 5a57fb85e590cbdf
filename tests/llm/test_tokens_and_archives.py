"""Packing, scoring, archives, page texts and vector search: round trips and brute force."""

import hashlib
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import main_text, packing, scoring, vector_search, warc
from quarry.llm.tokens import WORD_VOCABULARY, Encoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), WORD_VOCABULARY)


def test_ids_equal_the_tokenizer():
    texts = [None, "", "Don't! it's 's 'sam 12½", "ΑΣ ΟΔΟΣ", "é é 中文 😀 x", "a\x1cb\x85c <|endoftext|>"]
    whole = Tokenizer.from_file(VOCABULARY)
    whole.encode_special_tokens = True
    for text, ids in zip(texts, Encoder(VOCABULARY).encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_loses_nothing(odd_docs):
    rows = packing.pack_documents(odd_docs, VOCABULARY).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    encoder = Encoder(VOCABULARY)
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {k for k, _ in pieces} == set(text)
    for (key, n), parts in pieces.items():
        ids = np.append(encoder.encode([text[key]])[0], packing.END_ID).astype("<u4")
        assert len(ids) == n and sum(p.length for p in parts) == n * (2 if key == 1 else 1)
        for p in parts:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())


def test_scores(odd_docs):
    scored = scoring.score_texts(odd_docs, scoring.learn_bytes(odd_docs), scoring.learn_words(odd_docs))
    words = {r.doc_id: [*(r.text or "").lower().split(), None] for r in odd_docs.collect()}
    counts = Counter(w for k, ws in words.items() for w in ws * (2 if k == 1 else 1))
    total, kinds = sum(counts.values()), len(counts)
    for r in scored.collect():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]),) * 2 + (total,)
        assert r.score < 0


def plain_log10(counts: Counter, context: bytes, byte: int) -> float:
    """Prediction by partial matching for one byte, written out with dictionaries."""
    total, excluded = 0.0, set()
    for k in range(len(context), -1, -1):
        after = Counter()
        for (before, b), n in counts.items():
            if before.endswith(context[len(context) - k :]):
                after[b] += n
        free = {b: n for b, n in after.items() if b not in excluded}
        if free and byte in free:
            return total + math.log10((free[byte] - scoring.DISCOUNT) / sum(free.values()))
        if free:
            total += math.log10(len(free) * scoring.DISCOUNT / sum(free.values()))
        excluded |= set(after)
    return total - math.log10(256 - len(excluded))


def test_byte_scores_equal_brute_force(spark, monkeypatch):
    learned = ["abracadabra", "abba abba", None, "Ünder the bridge", "the lamp"]
    asked = ["abracadabra", "cabbage \U0001f600", "", None, "THE  lamps, the bridges", "zzz"]
    counts = Counter()
    for text in learned:
        data = scoring.END * scoring.ORDER + scoring.normal(text)
        counts.update((data[i - scoring.ORDER : i], data[i]) for i in range(scoring.ORDER, len(data)))
    expected = []
    for text in asked:
        data = scoring.END * scoring.ORDER + scoring.normal(text)
        steps = range(scoring.ORDER, len(data))
        expected.append(sum(plain_log10(counts, data[i - scoring.ORDER : i], data[i]) for i in steps))
    training = spark.createDataFrame([(t,) for t in learned], "text string")
    # Columns named like those used inside stay as they are.
    docs = spark.createDataFrame([(i, t, -i) for i, t in enumerate(asked)], "row long, text string, kept long")
    for most in (0, 12, 2_000_000):  # how much is at hand in memory changes nothing
        monkeypatch.setattr(scoring, "COMMON_GRAMS", most)
        model = scoring.learn_bytes(training)
        assert len(model.common.keys) <= most
        got = scoring.score_texts(docs, model, scoring.learn_words(training)).orderBy("row").collect()
        assert [(r.row, r.kept) for r in got] == [(i, -i) for i in range(len(asked))]
        assert np.allclose([r.score for r in got], expected, rtol=1e-9)
    empty = training.limit(0)
    nothing = scoring.score_texts(docs, scoring.learn_bytes(empty), scoring.learn_words(empty)).orderBy("row")
    assert math.isclose(nothing.first().score, -12 * math.log10(256), rel_tol=1e-9)
    assert scoring.score_texts(docs.limit(0), model, scoring.learn_words(training)).count() == 0


def test_byte_probabilities_sum_to_one(spark):
    keys, n = np.unique(scoring.grams(["abracadabra", "abba", None])[0], return_counts=True)
    counts = spark.createDataFrame(list(zip(keys.tolist(), n.tolist(), strict=True)), "key long, n long")
    contexts = (b"cabra", b"\n" * 5, b"zzzza", b"zzzzz")
    following = [(int.from_bytes(c + bytes([b]), "big"),) for c in contexts for b in range(256)]
    asked = spark.createDataFrame(following, "key long")
    logs = {r.key: r.log for r in scoring.gram_logs(counts, asked).collect()}
    for at in range(0, len(following), 256):
        assert math.isclose(sum(10 ** logs[k] for (k,) in following[at : at + 256]), 1, rel_tol=1e-9)


def test_archive_round_trip(spark, scratch_dir):
    same = "<p>" + "ä" * 600
    rows = [(1, "http://a/1", same), (2, None, same), (3, "http://a/3", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), scratch_dir)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("response", None), None: ("revisit", 2),
    }
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert bytes(got[2].payload) == same.encode() and got[1].url == "http://a/1"
    assert warc.read_records(index.filter("page_id = 3")).count() == 1


def test_archives_are_read_back_by_section(spark, scratch_dir, monkeypatch):
    rows = spark.range(300).selectExpr("id as page_id", "'u' as url", "repeat(sha2(string(id), 512), 9) as html")
    index = warc.write_archives(warc.mark_revisits(rows.coalesce(1)), scratch_dir)
    monkeypatch.setattr(warc, "SECTION", 10_000)
    monkeypatch.setattr(warc, "MOST_READ", 5_000)
    read = warc.read_records(index)
    sections = index.selectExpr("file", "offset div 10000").distinct().count()
    assert read.rdd.getNumPartitions() == sections > 5
    payloads = read.selectExpr("page_id", "string(payload) as html")
    assert payloads.exceptAll(rows.select("page_id", "html")).count() == 0 and payloads.count() == 300
    assert warc.read_records(index.limit(0)).count() == 0


def test_main_text():
    body = "A long first sentence, with commas, that reads like an article about rivers and stones."
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice"><p>{body}</p></div><div id=main><h1>River &amp; stone</h1>
    <p>{body}<br>More   text<p>Second <b>bo</b>ld.<script>var a="</p>"</script><form><input></form></div>
    <aside><p>{body}</p></aside><div class="comments"><p>{body}</p></div><footer>&copy; x</footer>"""
    assert main_text.main_text(page) == f"River & stone {body} More text Second bold."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_short_blocks_around_a_long_quote_are_kept():
    quote = "words of a long quotation, " * 20
    inner = f"<h1>Title</h1><p>A short first paragraph.</p><blockquote>{quote}</blockquote><p><a href=/x>Source</a></p>"
    whole = " ".join(f"Title A short first paragraph. {quote} Source".split())
    assert main_text.main_text(f"<body><div>Shop</div><article>{inner}</article></body>") == whole
    plain = f"<body><div><a href=/>Home</a> <a href=/b>More</a></div><div>{inner}</div></body>"
    assert main_text.main_text(plain) == whole


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16)).round(3)
    vectors[50:150] = vectors[50]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(table, table.filter("vec_id % 50 = 0")).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    hits = 0
    for q in range(0, 400, 50):
        score = (unit * unit[q]).sum(axis=1).round(12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(400), -score))[:5]) & set(got[q]))
    assert set(got) == set(range(0, 400, 50)) and hits >= 36
    assert got[100][:5] == [50, 51, 52, 53, 54]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_a_very_common_vector_does_not_spoil_the_pivots(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    first = table.orderBy(F.xxhash64("embedding")).first()
    copies = spark.range(5000, 5200).select(F.col("id").alias("vec_id"), F.lit(first.embedding).alias("embedding"))
    odd = spark.createDataFrame([(9000 + i, [1.0] * 3) for i in range(50)], table.schema)
    rows = table.unionByName(copies).unionByName(odd)
    assert len(np.unique(vector_search.choose_pivots(vector_search.usable(table.unionByName(copies))), axis=0)) == vector_search.PIVOTS
    got = vector_search.nearest_vectors(rows, table.filter("vec_id % 20 = 1")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = Counter()
    for r in got:
        if r.vec_id < 1500:
            best = np.argsort(-(unit @ unit[r.query_id]))[1:6]
            found["hit"] += r.vec_id in best
            found["all"] += 1
    assert len({r.query_id for r in got}) == 75
    assert found["hit"] >= 0.9 * found["all"] > 300


def test_wrappers_around_the_page_do_not_hide_the_article():
    words = "A long enough paragraph of the article, with commas, and more. " * 4
    menu = "<nav>Menu text</nav><div class=sidebar><p>Sidebar text, long enough to count, it seems.</p></div>"
    comments = f"<div id=comments><article><p>{'A remark of a reader, also long. ' * 9}</p></article></div>"
    article = f"<article><h1>Title</h1><p>{words}</p><p>Sum <math><mi>x</mi></math></p></article>"
    expected = f"Title {words.strip()} Sum x"
    for start, end in (("<div class='wrapper has-sidebar'>", "</div>"), ("<form>", "</form>"), ("<form><div id=header-page>", "</div></form>")):
        assert main_text.main_text(f"<body>{start}{menu}{article}{comments}{end}</body>") == expected
    assert main_text.main_text(f"<body>{comments}</body>") == ""


def test_deeply_nested_pages_take_linear_time():
    deep = "<div>text of a nested element, " * 12_000
    start = time.monotonic()
    assert len(main_text.main_text(deep)) > 300_000
    assert time.monotonic() - start < 20

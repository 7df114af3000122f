"""Corpus operators against brute force, exact round trips and held-out rows, on
small documents made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from seatrack.llm import divergence, factorisation, merkle, mixing, near_duplicates, packing, repeated_text, sharding, warc, wrappers
from seatrack.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id string"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def corpus():
    """Copies, near copies, shared passages, and odd rows: null, empty, blank,
    very long, repeated and non-ASCII texts."""
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(5, 120)) for _ in range(40)]
    base = words(rng, 150).split()
    for k in range(12):  # near copies at growing distance
        copy = list(base)
        for _ in range(k):
            copy[rng.randrange(150)] = f"x{rng.randrange(99)}"
        texts.append(" ".join(copy))
    passage = words(rng, 60)
    texts += [f"{words(rng, 30)} {passage} {words(rng, 20)}" for _ in range(5)]
    texts += [texts[0], texts[0].upper(), None, None, "", " \n\t ", "one", "one", "two words", words(rng, 9000), "é ü " * 90, "aa " * 200]
    return [(3 * i + 1, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def closure(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_match_a_closure(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + k, 101 + k) for k in range(30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    want = closure(links, {n for link in links for n in link})
    assert got == {n: want[n] for link in links if link[0] != link[1] for n in link}


def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch):
    sets = {r[0]: shingles(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = closure(links, sets)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(d for d in want if want[d] == d)


def test_all_texts_of_a_document_link_it(spark):
    rng = random.Random(8)
    texts = [words(rng, 100) for _ in range(6)]
    made = [(50, t) for t in texts] + [(60 + i, t + " end") for i, t in enumerate(texts)] + [(7, texts[3] + " stop"), (8, words(rng, 100))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {7: 7, 8: 8, 50: 7, **{60 + i: 7 for i in range(6)}}


def test_repeated_text_matches_brute_force(docs, rows):
    least = repeated_text.LEAST_BYTES
    data = {r[0]: (r[1] or "").encode() for r in rows}
    times = Counter(t[i:i + least] for t in data.values() for i in range(len(t) - least + 1))
    want = {}
    for doc, text in data.items():
        keep = bytearray(b"1" * len(text))
        for i in range(len(text) - least + 1):
            if times[text[i:i + least]] > 1:
                keep[i:i + least] = b"0" * least
        left = bytes(c for c, k in zip(text, keep) if k == 49)
        want[doc] = (len(text), len(text) - len(left), len(re.findall(b"0+", keep)), hashlib.sha256(left).hexdigest())
    assert any(0 < removed < size for size, removed, *_ in want.values())
    assert {r[0]: tuple(r)[1:] for r in repeated_text.repeated_text_report(docs).collect()} == want
    cut = repeated_text.remove_repeated_text(docs)
    assert cut.columns == docs.columns and all(len(r.text or "") == r.n_chars for r in cut.collect())


def test_packing_round_trip(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    for doc, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p.ids for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))] and own[0].doc_tokens == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(p.length for p in pieces) // 2048)


def test_fast_token_ids_equal_the_tokenizers():
    """The faster library gives the same ids for white space, endings, signs and special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokens = packing.TokenIds(file.read())
    rng = random.Random(5)
    parts = ["a", "é", "1", " ", "  ", "\n", "\t", "'s", "'", "!", "<|endoftext|>", "中", "\u3000", "\xa0", "e\u0301", "😀", "'ll", "\r\n", "\x85"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(3000)), " " * 2_000_000 + "a"]:
        assert tokens.of(text) == np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert tokens.fast


def test_mix_reaches_targets_and_repeats_itself(docs, rows):
    plan = mixing.mix_plan(docs).collect()
    assert plan_key(plan) == plan_key(mixing.mix_plan(docs.repartition(5)).collect()) and len(plan) == len(rows)
    largest = {}
    for r in plan:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    total = sum(r.size for r in plan)
    assert abs(sum(r.taken for r in plan) - 1.5 * total) <= max(largest.values())
    assert abs(sum({r.source: r.target for r in plan}.values()) - 1.5 * total) < 1e-3 * total
    assert mixing.mix_documents(docs).count() == sum(r.taken // r.size for r in plan if r.size)


def plan_key(plan):
    return sorted(map(repr, plan))


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    made = [(i, rng.randrange(1, 50), i % 40 if i % 3 else 0) for i in range(4000)]  # a third of all rows is one group
    placed = sharding.balanced_shards(spark.createDataFrame(made, "id long, size long, kind long"), 8, "size", "kind", "id").collect()
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(r)
    share = sum(m[1] for m in made) / 8
    assert len(placed) == 4000 and sorted(shards) == list(range(8))
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part))) and abs(sum(r.size for r in part) - share) < 0.02 * share + 50


def test_base_measures_and_verdicts(spark, docs, rows):
    got = {r.doc_id: r for r in divergence.quality_verdicts(docs).collect()}
    for doc, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(found, found[1:], found[2:]))
        inside = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(inside))
        assert r.base_failed == (len(found) < 50 or 100 * len(inside) > 50 * len(found)) and not (r.kept and r.base_failed)
    rng = random.Random(5)

    def letters(alphabet):
        return "".join(rng.choice(alphabet) for _ in range(5))
    prose = [" ".join(rng.choice(("the", "of", letters("aeioustrn"))) for _ in range(300)) for _ in range(20)]
    noise = " ".join(letters("ab#$%&12") for _ in range(300))
    made = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(prose)), (99, noise, "en")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in divergence.quality_verdicts(made).collect() if not r.kept and not r.base_failed} == {99}


@pytest.mark.parametrize("russian, dropped", [(3, set()), (12, {5000})])
def test_rare_languages_are_not_judged_by_others(spark, russian, dropped):
    rng = random.Random(6)

    def text(alphabet):
        return " ".join("".join(rng.choice(alphabet) for _ in range(5)) for _ in range(300))
    made = [(i, text("aeioustrn"), "en") for i in range(1500)] + [(2000 + i, text("оеаинтсрв"), "ru") for i in range(russian)]
    made.append((5000, text("ab#$%&12"), "ru"))  # noise made up for the test; only a Russian reference can tell it
    got = divergence.quality_verdicts(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == dropped


def test_fingerprints_follow_edits(docs, rows):
    got = {r.doc_id: r for r in merkle.neighbour_fingerprints(docs).collect()}
    for k, (doc, text, *_) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc].fingerprint == merkle.fingerprint(text) and (got[doc].near_edited == 1) == (text == edited)
    a = "\n".join(f"line {i} has some words of its own in it" for i in range(50))
    b = a.replace("line 20 has", "line 20 had")
    changed = merkle.edited_pieces(merkle.fingerprint(a), merkle.fingerprint(b))
    assert len(changed) == 1 and merkle.likeness(merkle.fingerprint(a), merkle.fingerprint(b)) > 0.9


def test_a_word_in_front_moves_few_pieces():
    rng = random.Random(7)
    for line in (words(rng, 800, 5000), "same " * 800, ""):
        assert b" ".join(merkle.word_pieces(line.encode().split(b" "))) == line.encode()
    line = words(rng, 800, 5000)
    old, new = merkle.fingerprint(line), merkle.fingerprint("new " + line)
    assert merkle.likeness(old, new) > 0.9 and len(merkle.edited_pieces(new, old)) < 6
    assert merkle.likeness(old, merkle.fingerprint(words(rng, 800, 5000))) < 0.05


def test_archives_round_trip(spark):
    page = "<p>" + "same words " * 20 + "\r\n\r\nWARC/1.1\r\n"  # text that looks like a record header
    made = [(5, "http://a.example/x y", page), (2, None, page), (9, "http://b.example", page), (3, "http://c.example/", "tiny"), (4, "u", "tiny"), (6, "u", None)]
    got = {r.page_id: tuple(r)[2:] for r in warc.archive_round_trip(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}

    def row(text, kind, first):
        return len(text), hashlib.sha256(text.encode()).hexdigest(), kind, first
    assert got == {2: row(page, "response", None), 5: row(page, "revisit", 2), 9: row(page, "revisit", 2),
                   3: row("tiny", "response", None), 4: row("tiny", "response", None), 6: row("", "response", None)}


def test_every_page_row_is_archived(spark):
    page = "<p>" + "same words " * 20
    made = [(None, "http://a.example/", page), (None, "http://b.example/", "b"), (None, None, None), (None, "", None), (7, "u", "one"), (7, "u", "two"),
            *[(8, "u", page)] * 3, *[(9, None, "tiny")] * 2]
    got = warc.archive_round_trip(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in got) == Counter(
        (i, hashlib.sha256((html or "").encode()).hexdigest(), len(html or "")) for i, _, html in made)
    assert Counter((r.record_type, r.refers_to) for r in got if r.payload_bytes == len(page)) == {("response", None): 1, ("revisit", 8): 3}


def test_main_texts(spark):
    plain = "<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>a<li>b</ul></nav><div class='cookie-notice'>Cookies</div>" \
            "<div id=content><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n text {0}<p>Second<br>line</div><div class=\"comments\">Nice</div><footer>f</footer></body>"
    article = "<body><nav>m</nav><article><h2>A</h2><form>Search</form><p>B</p><script>var x='</p>'</script></article><aside>side</aside>"
    made = [(1, "http://a.example/1", plain.format(1)), (2, "http://a.example/2", plain.format(2)), (3, "http://b.example/", article), (4, None, None), (5, "x", "")]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title 1\n\nFirst & bold text 1\n\nSecond line", 2: "Title 2\n\nFirst & bold text 2\n\nSecond line", 3: "A\n\nB", 4: "", 5: ""}
    wrapper = wrappers.align(*(wrappers.page_wrapper(wrappers.blocks(h)) for h in ("<ul><li>a<li>b</ul><p>x", "<ul><li>a</ul><h1>t</h1><p>x")))
    items, title, text = wrapper[4]
    assert items[4][0][2] and title[3] and not text[3]  # a repeated item, an optional title, a text that all have


def test_text_beside_the_largest_group_stays():
    assert wrappers.page_text("<body><h1>Title</h1><div><p>a</p><p>b</p></div></body>") == "Title\n\na\n\nb"
    assert wrappers.page_text("<body><section><p>four</p></section><div><p>sixsix</p></div>") == "four\n\nsixsix"


def test_template_texts_are_dropped(spark):
    page = "<body><article><h1>Title {0}</h1><p>Text {0}</p><div>{1}</div><p>All rights reserved</p></article>"
    made = [(i, "http://a.example/", page.format(i, "Same box")) for i in range(9)]
    made.append((9, "http://a.example/", "<body><article><h1>Title 9</h1><p>Text 9"))  # breaks off before the notice
    made += [(10 + i, "http://copies.example/", page.format(0, "Box")) for i in range(5)]
    made += [(20 + i, "http://plain.example/", f"<body><h1>Title {i}</h1><div><p>Text {i}</p><p>Notice</p></div>") for i in range(3)]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\n\nText {i}" for i in range(10))
    assert all(got[10 + i] == "Title 0\n\nText 0\n\nBox\n\nAll rights reserved" for i in range(5))
    assert all(got[20 + i] == f"Title {i}\n\nText {i}" for i in range(3))


def test_template_texts_are_found_among_any_number_of_others(spark):
    made = [(i, "http://long.example/", "<p>Notice" + "".join(f"<p>text {i} {k}" for k in range(1500))) for i in range(12)]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join(f"text {i} {k}" for k in range(1500)) for i in range(12)}


def test_class_names_that_only_mention_a_part():
    for page in ('<body class="single no-sidebar"><p>Text', '<article class="post comments-open"><p>Text', '<main id="menu"><p>Text', '<div class="has-sidebar"><p>Text'):
        assert [(text, any(name.endswith("*") for name in path)) for path, text in wrappers.blocks(page)] == [("Text", False)]
    for name in ("comments", "comment-list", "site-footer", "ad_300x250", "box cookie-notice"):
        assert wrappers.blocks(f'<div class="{name}">Text</div>') == [(("div*",), "Text")]


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(4)
    made = [(i, i % 2, words(rng, 80, 300) if i % 2 else " ".join([words(rng, 1)] * 80)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, _, t in made] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, q, _ in made] + [(5000, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in factorisation.score_documents(docs, labels).collect()}
    held = [(got[i], q) for i, q, _ in made if got[i].held_out]
    assert len(held) > 80 and sum(r.predicted == q for r, q in held) >= 0.98 * len(held)
    assert all(0 <= got[i].score <= 1 for i in (1000, 1001))


def test_pair_sum_is_the_sum_over_pairs():
    import numpy as np
    random_ = np.random.default_rng(1)
    machine = factorisation.FactorisationMachine(random_.normal(size=9), random_.normal(size=(9, 3)))
    values = random_.normal(size=9)
    slow = machine.weights @ values + sum(machine.vectors[i] @ machine.vectors[j] * values[i] * values[j] for i, j in combinations(range(9), 2))
    assert abs(machine.margin(np.arange(9), values) - slow) < 1e-9


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (near_duplicates.near_duplicate_groups(empty), repeated_text.repeated_text_report(empty), packing.pack_documents(empty), mixing.mix_plan(empty),
                  divergence.quality_verdicts(empty), merkle.neighbour_fingerprints(empty), warc.archive_round_trip(pages), wrappers.main_texts(pages),
                  factorisation.score_documents(empty, labels), sharding.balanced_shards(empty.select("doc_id", "n_chars"), 4, "n_chars", "doc_id", "doc_id")):
        assert found.count() == 0


def test_shares_hold_halfway_through_the_mix(spark):
    made = [(n, "w " * 10, "a" if n < 100 else "b" if n < 1000 else "c") for n in range(2000)]  # a is small, but weighs most: it comes twice
    mix = mixing.mix_documents(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    share = [sum(r.source == "a" for r in part) / len(part) for part in (mix[:len(mix) // 8], mix)]
    assert share[0] > share[1] > 0
    early = [r.doc_id for r in mix[:len(mix) // 8] if r.source == "a"]
    assert len(early) > len(set(early)) > 0                                                     # second passes begin before others' first ones end


def test_equal_texts_share_a_shard(spark):
    made = [(n, 50 + n % 7, n // 9) for n in range(3000)]
    placed = sharding.balanced_shards(spark.createDataFrame(made, "id long, size long, kind long"), 16, "size", "kind", "id").collect()
    assert len({(r.kind, r.shard) for r in placed}) == len({r.kind for r in placed})


def test_copies_are_packed_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 2000)
    made = [(n, f"some words of document {n}") for n in range(200)]
    groups: dict = {}
    for r in packing.pack_documents(spark.createDataFrame(made + made, "doc_id long, text string")).collect():
        groups.setdefault(r.doc_id, set()).add(r.sequence_id >> 32)
    assert sum(len(g) > 1 for g in groups.values()) > 100


def test_broken_tags_are_read_once_and_lose_no_text():
    for unit in ("<a ", "<div>x", "<p title=\"", "<!", "<i x='"):
        wrappers.blocks(unit * 100_000)                                                         # takes minutes if any stretch is read again and again
    assert wrappers.page_text("<p><a href=/x don't>one</a></p><p title=\"5\" tall\">two</p><p>it's</p>") == "one\n\ntwo\n\nit's"


def test_headings_above_own_text_stay(spark):
    made = [(n, "http://a.b/c", f"<article><h1>Soup {n}</h1><h2>Method</h2><p>Boil {n}.</p><h2>Notice</h2><p>All rights reserved.</p></article>") for n in range(5)]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Soup {n}\n\nMethod\n\nBoil {n}." for n in range(5)}

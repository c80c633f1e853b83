"""The text operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from trailfold.llm import decontaminate, language, packing, pii, quality, simhash, spotsigs, suffixes, toxicity, warc

SCHEMA = "doc_id long, text string, fingerprint string, score string, start string, group string, packed string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _prose(draw: random.Random, words: int) -> str:
    syllables = "ka lo mi re tu sa ven dor pil ost".split()
    parts = ["the", "of", "and"]
    return " ".join(
        draw.choice(parts) if draw.random() < 0.3 else "".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(words)
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    out = {k: _prose(draw, draw.choice([1, 3, 40, 200])) for k in range(0, 60, 2)}
    out |= {101: None, 103: "", 105: " \n\t", 107: "!?", 109: "é🙂", 111: _prose(draw, 9000), 113: "x" * 5000}
    out |= {201: out[4], 203: out[4], 205: _prose(draw, 150)}
    words = out[205].split()
    words[70] = "changed"
    return out | {207: " ".join(words), 5000: out[205][:400] + _prose(draw, 30)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, *[None] * 5) for k, t in texts.items()], SCHEMA).repartition(3).cache()


def _operators(spark, empty):
    """Every operator over a table, with models and patterns from a fixed small set."""
    model = language.LanguageModel(["xx"], np.zeros((1 << language.BITS, 1), np.float32), np.zeros(1))
    items = spark.createDataFrame([(1, "ka lo mi"), (2, None)], "item_id long, text string")
    yield pii.personal_data(empty)
    yield pii.mask_personal_data(empty)
    yield spotsigs.compare_with_edited(empty)
    yield simhash.near_duplicates(empty)
    yield decontaminate.benchmark_hits(empty, items)
    yield decontaminate.keep_clean(empty, items)
    yield language.identify(empty, model)
    yield language.keep_identified(empty, model)
    yield suffixes.remove_repeats(empty)
    yield toxicity.toxicity_scores(empty, toxicity.fit([], np.zeros(0, int), 0.0))
    yield quality.quality_scores(empty, quality.fit([], np.zeros(0, int), 0.0))
    yield packing.pack_documents(empty, TOKENIZER)


def test_empty_tables(spark):
    assert [df.count() for df in _operators(spark, spark.createDataFrame([], SCHEMA))] == [0] * 12


def test_repeated_rows_give_repeated_results(spark, docs):
    rows = docs.where("doc_id in (4, 101, 103)")
    twice = rows.unionAll(rows)
    for df in _operators(spark, twice):
        ids = Counter(r[0] for r in df.select("doc_id").collect())
        assert set(ids.values()) <= {2}, df.columns


def test_plain_and_disguised_identifiers():
    text = "a jo@x.org b 4111 1111 1111 1111 c +1 (555) 010-9999 d 10.0.0.1 e 300.1.1.1 f jo [at] mail dot example dot com"
    text += " g four one one one one one one one one one one one one one one one h jоe@mаil.example"
    plain = pii.find_plain(text)
    assert [s.kind for s in plain] == ["email", "card", "phone", "ip"]
    hidden = pii.find_disguised(text, plain)
    assert [text[s.start : s.end].split()[0] for s in hidden] == ["jo", "four", "jоe@mаil.example"]
    assert pii.mask("at one dot in the text, 12 of them") == "at one dot in the text, 12 of them"
    assert pii.mask("to jo@x.org!") == "to [EMAIL]!" and pii.mask(None) is None
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("@x.y" * 3 + "a@b.c._d@e.f", "a@b@c.d @e.f x@.y z@q.", "a.@-.-@b.c"):
        assert [s[:2] for s in pii.find_plain(text)] == [m.span() for m in pattern.finditer(text)]


def test_every_text_that_hides_an_identifier_is_normalised(monkeypatch):
    # Made-up numbers and addresses.
    for text in ("4111 1111 1111 111 one", "10.0.0.one", "+one (555) 010-9999", "+1 (555) (oh) 10-9999", "one.one.one.one"):
        assert pii.mask(f"a {text}, b") in ("a [CARD], b", "a [IP], b", "a [PHONE], b")
    assert pii.mask("NİNE 5, ſix 5 or fıve one") == "NİNE 5, ſix 5 or fıve one"
    draw = random.Random(9)
    parts = ["one", "Two", "oh", "4111", "1", "0", "+", ".", " ", " ", "-", "(", ")", "jo", "@", " at ", " dot ", "mail to ", "[at]", "<dot", "x.org", "е", "１"]
    texts = ["".join(draw.choices(parts, k=draw.randint(4, 16))) for _ in range(40_000)]
    found = [pii.find_disguised(t, pii.find_plain(t)) for t in texts]
    monkeypatch.setattr(pii, "may_be_disguised", lambda text: True)
    assert found == [pii.find_disguised(t, pii.find_plain(t)) for t in texts] and sum(map(bool, found)) > 100


def test_a_bare_at_is_undone_where_an_address_is_meant():
    # Made-up addresses.
    for before in ("write to ", "E-mail: ", "my email is ", "email me at "):
        assert pii.mask(f"{before}jo.b at mail.example today") == f"{before}[EMAIL] today"
    assert pii.mask("ask jo at mail.example dot com") == "ask [EMAIL]"
    for text in ("look at site.example", "write to us at site.example", "email us at 10.30", "e-mail: seen at 10.30"):
        assert pii.mask(text) == text


def test_edited_texts(docs, texts):
    ids = sorted(texts)
    found = {r.doc_id: r for r in spotsigs.compare_with_edited(docs).collect()}
    assert sorted(found) == ids
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and found[i].n_chars == len(own)
    assert found[201].near_next == 1 and found[201].fingerprint == found[4].fingerprint


def test_similar_sets_match_all_pairs(spark):
    draw = random.Random(2)
    sets = {k: sorted(draw.sample(range(60), draw.randint(1, 12))) for k in range(60)}
    sets |= {k + 100: sorted({*s, 99}) for k, s in list(sets.items())[:30]}
    df = spark.createDataFrame(list(sets.items()), "doc_id long, fingerprint array<int>")
    first = {tuple(s): k for k, s in sorted(sets.items(), reverse=True)}
    wanted = set()
    for a, i in first.items():
        for b, j in first.items():
            if i < j and len({*a} & {*b}) >= 0.8 * len({*a} | {*b}):
                wanted.add((i, j))
    assert {(r.a, r.b) for r in spotsigs.similar_pairs(df, 0.8).collect()} == wanted and wanted


def test_links_match_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    # One crowd of near copies, larger than a block, among scattered fingerprints.
    monkeypatch.setattr(simhash, "BLOCK", 16)
    centre = draw.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(120)}
    prints |= {draw.getrandbits(64) for _ in range(60)} | {0, 7, (1 << 64) - 1}
    values = np.array(sorted(prints), np.uint64)

    def components(pairs) -> set[frozenset]:
        of = {int(v): {int(v)} for v in values}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for x in of[b]:
                    of[x] = of[a]
        return {frozenset(s) for s in of.values()}

    close = [(int(a), int(b)) for a in values for b in values[np.bitwise_count(values ^ a) <= 3]]
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    found = simhash.contracted(simhash.links(df, 3)).collect()
    assert components((r.u % (1 << 64), r.v % (1 << 64)) for r in found) == components(close)


def test_benchmark_windows_match_a_plain_scan(docs, texts, spark, monkeypatch):
    words = decontaminate.words_of
    items = [(1, " ".join(texts[111].split()[500:530])), (2, texts[205].upper()), (3, "ka lo"), (4, None), (5, "?"), (None, texts[111][:300])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = {}
    for i, text in texts.items():
        own, hit, seen = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            size = min(10, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen |= {str(item)} - {"None"}
        wanted[i] = (len(own), len(hit), sorted(seen))
    for chars in (decontaminate.PASS_CHARS, 300):  # one pass, and several
        monkeypatch.setattr(decontaminate, "PASS_CHARS", chars)
        found = decontaminate.benchmark_hits(docs, bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == wanted
    assert {1, 2} <= {int(x) for w in wanted.values() for x in w[2]}
    clean = {r.doc_id for r in decontaminate.keep_clean(docs, bench.where("item_id is null")).collect()}
    assert clean == set(texts) - {111}


def test_repeated_strings_match_a_plain_count(docs, texts, monkeypatch):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    for small in (suffixes.SMALL, 8):
        monkeypatch.setattr(suffixes, "SMALL", small)
        for row in suffixes.remove_repeats(docs).collect():
            text = data[row.doc_id]
            gone = np.zeros(len(text), bool)
            for k in range(len(text) - 199):
                if count[text[k : k + 200]] > 1:
                    gone[k : k + 200] = True
            kept = bytes(np.frombuffer(text, np.uint8)[~gone])
            assert (row.n_bytes, row.n_removed) == (len(text), int(gone.sum())), row.doc_id
            assert row.n_spans == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
            assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_multikey_quicksort():
    draw = np.random.default_rng(1)
    columns = [draw.integers(0, 5, 20_000), draw.integers(0, 1000, 20_000)]
    order = suffixes.multikey_quicksort(columns)
    assert (order[np.lexsort([order, *[c[order] for c in reversed(columns)]])].size) == 20_000
    pairs = list(zip(*(c[order].tolist() for c in columns), strict=True))
    assert pairs == sorted(pairs)


def test_packed_pieces_restore_the_ids(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER, window=256).collect()
    for i, text in texts.items():
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        pieces = sorted((r.start, r.ids, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [x for p in pieces for x in p[1]] == wanted
        assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for _, ids, crc in pieces)
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= 256


def test_added_tokens_are_one_id():
    from tokenizers import Tokenizer

    tokenizer, own = Tokenizer.from_file(TOKENIZER), packing.tokenizer_at(TOKENIZER)
    for text in ("ka lo <|endoftext|> mi", "<|endoftext|><|endoftext|>re", "<|endoftext|>" + "x" * 3000, "<|endoftext |>"):
        ids = own.encode(text).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.count(tokenizer.token_to_id("<|endoftext|>")) == text.count("<|endoftext|>")


def test_archives_round_trip(spark, scratch):
    long = "<p>é" * 400
    pages = {1: long, 2: "short", 3: long, 4: None, 5: "short", 6: "\r\n\r\nWARC/1.1\r\n" * 300}
    df = spark.createDataFrame([(k, f"https://a.example/{k}", h) for k, h in pages.items()], "page_id long, url string, html string")
    folder = os.path.join(scratch, "warc")
    names = [r.archive for r in warc.write_archives(df, folder).collect()]
    rows = {r.page_id: r for r in warc.archived_records(spark, folder, names).collect()}
    for k, html in pages.items():
        payload = (html or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {1: 3}
    chunks = warc.read_chunks(spark, folder, names, chunk=100).where("record_id = 'urn:page:6'").orderBy("chunk_no").collect()
    assert b"".join(c.payload for c in chunks).decode() == pages[6] and len(chunks) > 10


def test_language_of_held_out_texts():
    draw = random.Random(4)
    sounds = {"aa": "ka lo mi re", "bb": "sch pfu ert ung"}
    make = lambda lang: " ".join("".join(draw.choices(sounds[lang].split(), k=3)) for _ in range(20))
    counts = np.full(((1 << language.BITS), 2), language.SMOOTHING)
    for k, lang in enumerate(sounds):
        chars, _ = language.ngrams.code_points([" ".join(make(lang) for _ in range(30))])
        for order in language.ORDERS:
            np.add.at(counts[:, k], language.ngrams.hashed_ngrams(chars, order, language.BITS), 1)
    model = language.LanguageModel(["aa", "bb"], np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log([0.5, 0.5]))
    own = [make("aa"), make("bb"), None, "12 !", ""]
    assert language.score(model, own)[0] == ["aa", "bb", "und", "und", "und"]


def test_rare_languages_are_learned_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_TRAINING_DOCS", 20)
    rows = [(k, "ka lo mi re", "aa") for k in range(2000)] + [(k, "sch pfu ert ung", "bb") for k in range(2000, 2003)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"] and np.allclose(np.exp(model.prior), [2000 / 2003, 3 / 2003])
    assert language.score(model, ["pfu ung sch ert", "mi ka"])[0] == ["bb", "aa"]


@pytest.mark.parametrize("moves", [[[0.5, -0.6], [-0.6, 0.4]], [[1.5, -1.5], [-1.5, 1.5]], [[-1.5, 1.5], [1.5, -1.5]]])
def test_marginals_match_enumeration(moves):
    potentials = np.array([0.4, -1.0, 2.0, 0.3, -0.5] + [0.1, -0.2, 0.0] * 4)
    moves, begins = np.array(moves), np.isin(np.arange(17), (0, 3))
    wanted = np.zeros(17)
    for part in (slice(0, 3), slice(3, 17)):
        size, total = part.stop - part.start, 0.0
        for states in np.ndindex(*[2] * size):
            s = np.array(states)
            weight = np.exp((potentials[part] * s).sum() + sum(moves[a, b] for a, b in zip(s, s[1:], strict=False)))
            wanted[part] += weight * s
            total += weight
        wanted[part] /= total
    assert np.allclose(toxicity.marginals(potentials, begins, moves), wanted, atol=1e-9)


def test_classifiers_on_held_out_texts():
    draw = random.Random(6)
    clean = [_prose(draw, 60) for _ in range(240)]
    rude = [f"{_prose(draw, 30)} rotter {_prose(draw, 30)} knave" for _ in range(120)]
    shouted = [t.upper().replace(" ", "!! ") for t in clean[:120]]
    toxic = np.array([0] * 120 + [1] * 60)
    model = toxicity.fit(clean[:120] + rude[:60], toxic, 1 / 3)
    scores, spans = toxicity.score(model, toxicity.Potentials(model), clean[120:] + rude[60:] + [None])
    assert np.mean(np.array(scores[:120]) < 0.7) > 0.95 and np.mean(np.array(scores[120:180]) >= 0.7) > 0.95
    assert {rude[60][a:b] for a, b in zip(spans[120][::2], spans[120][1::2], strict=True)} == {"rotter", "knave"}
    good = quality.fit(clean[:120] + shouted[:60], 1 - toxic, 2 / 3)
    assert np.mean(quality.score(good, clean[120:]) >= 0.5) > 0.95 and np.mean(quality.score(good, shouted[60:]) < 0.5) > 0.95
    assert 0 <= quality.score(good, [None])[0] <= 1

"""The text queries over a folder of small tables, against plain Python.

All texts, addresses, numbers and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import pytest
import xxhash

from trailfold.llm import queries

LABELS = "doc_id long, quality int, toxic int"
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _remainder(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("ka lo mi re tu sa ven dor".split(), k=3)) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    found = "call +1 (555) 010-9999 or jo@x.example, ip 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111 or 4111 1111 1111 1112"
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: found, 5: f"{found} {prose(5)} a@b c@d.e.f +12 1.2.3.4.5.6.7.8", 6: "one two"}
    for k in range(10, 250):
        kind = k % 4
        body = prose(draw.randint(20, 60))
        if kind == 1:
            body = " ".join(f"{w} grumblehead" if draw.random() < 0.2 else w for w in body.split()) + " grumblehead"
        elif kind == 2:
            body = " ".join(w for w in body.split()[:8] for _ in range(6))
        out[k] = body
    long = prose(400)
    return out | {300: long, 301: long, 302: long + " end", 303: long.upper(), 304: "start " + long, 305: None}


@pytest.fixture(scope="module")
def items(texts) -> list[tuple[str | None, str | None]]:
    words = texts[300].split()
    return [("b", " ".join(words[5:30])), ("a", " ".join(words[25:40])), ("c", "one two"), ("d", None), (None, texts[12]), ("e", "nowhere")]


@pytest.fixture(scope="module")
def labels(texts) -> list[tuple]:
    rows = [(k, int(k % 4 != 2), int(k % 4 == 1)) for k in range(10, 250)]
    return [*rows, (1, 0, 1), (4, None, None), (None, 1, 1), (9999, 0, 0)]


@pytest.fixture(scope="module")
def folder(spark, scratch, texts, items, labels) -> str:
    target = f"{scratch}/text-tables"
    rows = [(k, t, ["xx", "yy", None][k % 3]) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{target}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{target}/benchmark.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{target}/labels.parquet")
    return target


def _valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_personal_data(spark, folder, texts):
    for row in queries.personal_data(spark, folder).collect():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern) in enumerate(KINDS.items())
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if _valid(kind, m.group())
        ]
        assert row.base_sha256 == _sha(",".join(s for *_, s in sorted(spans))), row.doc_id
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(p == k for _, p, _ in spans) for k in range(4)]


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    prints = {k: _fingerprint(t) for k, t in texts.items()}
    component = {k: k for k in texts}
    for _ in texts:
        before = dict(component)
        for a, b in combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, folder).collect()}
    assert found == {k: (f"{prints[k]:016x}", component[k]) for k in texts}
    assert component[303] == component[301] == 300


def test_benchmark_contamination(spark, folder, texts, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), t or ""))
    for row in queries.benchmark_contamination(spark, folder).collect():
        own, hit, seen = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            passage = words(text)
            size = min(10, len(passage))
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)} if size else set()
            places = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows]
            hit |= {k + j for k in places for j in range(size)}
            seen |= {item} if places and item else set()
        expected = (len(own), len(hit), len(seen), _sha(",".join(sorted(seen))), bool(hit))
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected, row.doc_id


@pytest.mark.parametrize(("query", "column", "threshold"), [("toxic_documents", 2, 0.7), ("document_quality", 1, 0.5)])
def test_held_out_labels(spark, folder, scratch, texts, labels, query, column, threshold):
    """Held-out documents are judged rightly, and their labels change no score."""
    rows = getattr(queries, query)(spark, folder).collect()
    truth = {r[0]: r[column] for r in labels if r[0] in range(10, 250)}
    assert {r.doc_id: r.held_out for r in rows} == {k: _remainder(k, 3) == 1 for k in texts}
    assert all(r.predicted == int(r.score >= threshold) and 0 <= r.score <= 1 for r in rows)
    held = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert sum(held) >= 0.95 * len(held)

    turned = [(k, *(1 - v if v is not None and _remainder(k, 3) == 1 else v for v in of)) for k, *of in labels if k is not None]
    other = f"{scratch}/{query}-turned-labels"
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    spark.createDataFrame(turned, LABELS).write.parquet(f"{other}/labels.parquet")
    again = getattr(queries, query)(spark, other).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx({r.doc_id: r.score for r in rows})


def test_languages(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert {k: r.held_out for k, r in rows.items()} == {k: _remainder(k, 4) == 2 for k in texts}
    without_letter = {k for k, t in texts.items() if not re.search(r"[^\W\d_]", t or "")}
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == without_letter
    assert {r.lang_pred for r in rows.values()} <= {"xx", "yy", "und"}

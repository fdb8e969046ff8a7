"""The corpus jobs as a whole, digests included, against plain Python over a small table with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from starload.llm.decontaminate import benchmark_matches
from starload.llm.queries import (
    URL_RULES,
    count_tokens,
    find_personal_data,
    find_secrets,
    judge_pages,
    remove_repeats,
    score_quality,
    table,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in table(spark, folder, "documents").select("doc_id", "text").collect()}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.group().split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m.group())) <= 19 and luhn(digits_of(m.group()))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m.group())) <= 15),
}
SECRETS = {
    "assign": (
        r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m.group(1)) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m.group()) >= 16),
}


def places(text: str, forms) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, (pattern, valid) in forms.items() for m in re.finditer(pattern, text) if valid(m)]


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_personal_data_of_every_document(spark, folder, texts):
    rows = find_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = places(texts[r.doc_id], PERSONAL)
        counts = Counter(kind for kind, *_ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in PERSONAL)
        assert r.base_sha256 == digest(spans)
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))
        assert ((r.text or "") != texts[r.doc_id]) == bool(r.spans)


def test_secrets_of_every_document(spark, folder, texts):
    rows = find_secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        order = list(SECRETS)
        spans = sorted(places(texts[r.doc_id], SECRETS), key=lambda s: (s[1], order.index(s[0])))
        counts = Counter(kind for kind, *_ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[k] for k in SECRETS)
        assert r.base_sha256 == digest(spans)


def test_rules_of_every_page(spark, folder):
    urls = {r.page_id: r.url or "" for r in table(spark, folder, "pages").select("page_id", "url").collect()}
    rows = judge_pages(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = urls[r.page_id].partition("://")[2]
        host = re.match("[^/?#]*", rest).group()
        path = re.match("[^?#]*", rest[len(host) :]).group()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fitting = [u for u in URL_RULES if f".{host}".endswith(f".{u.host}") and path.startswith(u.path)]
        rule = max(fitting, key=lambda u: len(u.name), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule.name if rule else None)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")


def test_quality_of_documents_that_no_label_was_learned_from(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    quality = {r.doc_id: r.quality for r in table(spark, folder, "labels").collect()}
    rows = score_quality(spark, folder).collect()
    assert len(rows) == table(spark, folder, "documents").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    judged = [r.predicted == quality[r.doc_id] for r in rows if r.held_out and r.doc_id in quality]
    assert sum(judged) >= 0.95 * len(judged) > 0


def test_texts_left_without_repeats(spark, folder, texts):
    rows = {r.doc_id: r for r in remove_repeats(spark, folder).collect()}
    size = 400
    windows = Counter(t[i : i + size] for t in map(str.encode, texts.values()) for i in range(len(t) - size + 1))
    for doc_id, text in texts.items():
        data, kept, until = text.encode(), bytearray(), 0
        for i in range(len(data)):
            if i + size <= len(data) and windows[data[i : i + size]] > 1:
                until = i + size
            if i >= until:
                kept.append(data[i])
        r = rows[doc_id]
        assert (r.n_bytes, r.n_removed) == (len(data), len(data) - len(kept))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert r.text == kept.decode(errors="replace")


def test_token_counts_of_every_document(spark, folder, texts):
    rows = count_tokens(spark, folder).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t.encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)


def least_edits(item: str, text: str) -> int:
    """Edit distance of ``item`` to the nearest part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_benchmark_items_within_their_edits(spark, documents):
    """Made-up items, and texts that hold them with more and more edits."""
    rng = random.Random(3)
    items = ["".join(rng.choices("abcd ", k=60)) for _ in range(4)]
    texts = []
    for item in items:
        for edits in range(7):
            text = list(item)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice(["", "x", "ab"])
            texts.append("".join(rng.choices("abcd ", k=30)) + "".join(text) + "".join(rng.choices("abcd ", k=30)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_matches(documents(list(enumerate(texts))), benchmark).collect()}
    distances = {(d, i): least_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {pair: n for pair, n in distances.items() if n <= int(60 * 0.06)}
    assert 0 < len(found) < len(texts)

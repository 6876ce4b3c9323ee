"""The named corpus queries against plain Python over whole tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from traction.llm import queries
from traction.llm.pretokens import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sf0001):
    table = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"], strict=True)))


def rows_of(found, *columns):
    rows = found.select("doc_id", *columns).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: tuple(r)[1:] for r in rows}


def encoded(name, texts, end):
    tokenizer = Tokenizer.from_str(tokenizer_json(name=name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, *end] for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(spark, sf0001, texts):
    sizes = {i: len(ids) for i, ids in encoded("byte_bpe_50k.json", texts, []).items()}
    expected = {i: (len((t or "").encode()), sizes[i], sizes[i] > 512) for i, t in texts.items()}
    assert rows_of(queries.token_count_report(spark, sf0001), "n_bytes", "n_tokens", "over_limit") == expected


def test_token_files(spark, sf0001, texts):
    expected, start = {}, 0
    for i, ids in encoded("byte_bpe_50k.json", texts, [2]).items():
        expected[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert rows_of(queries.token_file_round_trip(spark, sf0001), "start", "n_tokens", "ids_crc32") == expected


def test_packed_sequences(spark, sf0001, texts):
    size, expected = 4096, {}
    for i, ids in encoded("word_bpe_49k.json", texts, [1]).items():
        for piece, at in enumerate(range(0, len(ids), size)):
            expected[i, piece] = (at, len(ids[at : at + size]), crc(ids[at : at + size]))
    rows = queries.packed_sequences(spark, sf0001).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))]).tolist()
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / size + 1


def test_benchmark_contamination(spark, sf0001, texts):
    items = pq.read_table(os.path.join(sf0001, "benchmark.parquet")).to_pydict()
    windows = defaultdict(set)
    for item, text in zip(items["item_id"], items["text"], strict=True):
        words = ALNUM.findall(lower_ascii(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(item))
    sizes, expected = {len(w) for w in windows}, {}
    for i, text in texts.items():
        words = ALNUM.findall(lower_ascii(text))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if known := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= known
        expected[i] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words))
    assert any(row[-1] for row in expected.values())
    names = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(queries.benchmark_contamination(spark, sf0001), *names) == expected


def test_simhash_components(spark, sf0001, texts):
    prints = []
    for text in texts.values():
        words = WORD.findall(lower_ascii(text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3) if words else 0)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    values, ids = np.array(prints, np.uint64), np.array(list(texts))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    component, before = ids.copy(), None
    while before is None or (component != before).any():
        before = component
        component = np.where(near, component, ids.max()).min(axis=1)
    expected = {i: (f"{p:016x}", c) for i, p, c in zip(texts, prints, component.tolist(), strict=True)}
    assert rows_of(queries.simhash_components(spark, sf0001), "fingerprint", "component_id") == expected


def test_document_quality(spark, sf0001, texts):
    expected = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({j for k, w in enumerate(windows) if times[w] > 1 for j in range(k, k + 8)})
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected[i] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeated, len(words) < 20 or 100 * repeated > 30 * len(words),
        )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = queries.document_quality(spark, sf0001)
    assert rows_of(found, *names) == expected
    assert found.where("kept AND base_failed").isEmpty() and found.where("kept").count() > len(texts) / 2


def test_secret_spans(spark, sf0001, texts):
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 0, 20),
        "hex": ("[0-9a-f]+", 0, 0, 24),
    }
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), k, f"{name}:{m.start()}:{m.end()}")
            for k, (name, (pattern, flags, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least
        ]
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        expected[i] = (*counts, sha256(",".join(s[2] for s in sorted(spans))))
    assert rows_of(queries.secret_spans(spark, sf0001), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_deduplicated_lines(spark, sf0001, texts):
    holders = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    keys = {i: [lower_ascii(x.strip(BLANKS)) for x in found] for i, found in lines.items()}
    for i, found in keys.items():
        for key in found:
            holders[key].add(i)
    expected = {}
    for i, found in lines.items():
        kept = [x for x, key in zip(found, keys[i], strict=True) if len(key) < 10 or min(holders[key]) == i]
        expected[i] = (len(found), len(found) - len(kept), sha256("\n".join(kept)))
    assert rows_of(queries.deduplicated_lines(spark, sf0001), "n_lines", "n_dropped", "kept_sha256") == expected


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = queries._table(spark, sf001, "labels").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean([np.mean(np.array(clean) < s) for s in toxic]) > 0.9  # chance that a toxic text scores higher

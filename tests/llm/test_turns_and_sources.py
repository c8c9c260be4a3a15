"""Turn repair, source divergence and source mixing against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from murmur.llm.source_divergence import DIVERGENCE_SQL, audit_sources
from murmur.llm.source_mixing import mix_sources, share_words
from murmur.llm.turn_repair import audit_conversations

TURNS = "conv_id long, turn long, role string, text string, cost int"  # `cost` clashes with a column of the result
TEXTS = "doc_id long, text string, lang string, source string, id string"


def cheapest_repair(rows):
    """The result for one conversation by a search over all edits, cheapest and then alphabetically first."""
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    names, heap, done = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = follows[-1]
        heapq.heappush(heap, (cost + 2, audit + "I", i, new, (*out, names[new] + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = cost + (faults[i] == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", i + 1, new, (*out, f"{names[new]}:{text}")))
                if role[0] in follows:
                    heapq.heappush(heap, (more, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("chunk_bits", [1, 3, 12])
def test_repairs_are_the_cheapest_whatever_the_chunks(spark, chunk_bits):
    draw, rows = random.Random(chunk_bits), []
    for conv in [None, *range(40)]:  # made-up turns; the first conversation is long
        for _ in range(150 if conv is None else draw.randint(1, 9)):
            rows.append((conv, draw.choice([None, *range(40)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                         draw.choice([None, "", " \n", "Yes.", "no", f"It is {draw.randint(0, 999)}.", f"Is it {draw.randint(0, 999)}"]), 1))
    rows += [(50, i, "tool", f"Call {i}.", 1) for i in range(30)]  # no turn fits, so costs are handed on from chunk to chunk
    ids = spark.createDataFrame([(i,) for i in [None, *range(40), 50, 99]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in audit_conversations(spark.createDataFrame(rows, TURNS), ids, chunk_bits).collect()}
    assert len(got) == 43 and got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, found in got.items():
        assert found == cheapest_repair([r[1:4] for r in rows if r[0] == conv]), conv


def test_no_turns_at_all(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit_conversations(none).count() == 0
    assert audit_conversations(none, spark.createDataFrame([(3,)], "conv_id long")).first()["audit"] == ""


@pytest.fixture(scope="module")
def texts(spark):
    draw, rows = random.Random(6), []
    words = ["one", "Two", "THREE", "l\u00e9ger", "\u00c9t\u00e9", "x", "\u0928\u092e\u0938\u094d\u0924\u0947", "4th", "a-b", "_", "\x00nul"]
    for i in range(120):
        text = " ".join(draw.choices(words, weights=range(1, 12), k=draw.randint(0, 30)))
        rows.append((i, draw.choice([text, text, text, None, ""]), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "b", "\u00e9", None]), "own"))
    rows += [(200, "few words", "fr", "a", None), (201, None, "fr", "b", None)]  # no term of this language is kept
    return spark.createDataFrame(rows + rows[:9], TEXTS)


def test_divergence_equals_sql(spark, texts):
    documents = texts.toPandas()
    with duckdb.connect() as db:
        db.register("documents", documents)
        want = db.sql(DIVERGENCE_SQL).fetchall()
    got = audit_sources(texts).collect()
    assert Counter(map(tuple, got)) == Counter(want) and {r.part for r in got} == {"pair", "term"}
    assert ("fr", "a", "pair", "b", 0, 1) in set(map(tuple, got))
    assert audit_sources(texts.limit(0)).count() == 0


def test_excess_words_go_to_other_sources():
    targets = share_words({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}, 150)
    assert targets == {"a": 20, "b": Fraction(260, 3), "c": Fraction(130, 3), None: 0}
    assert share_words({"a": 10, "b": 10}, {"a": 1}, 15) == {"a": 15, "b": 0} and share_words({}, {}, 0) == {}


@pytest.mark.parametrize("importance", [None, "weight"])
def test_mix_meets_targets(spark, importance):
    draw = random.Random(9)
    rows = [(i, " ".join("w" * draw.randint(1, 90)), f"s{i % 4}" if i % 5 else None, 1.0 + i % 2) for i in range(1500)]
    rows += [(1500, None, "s0", 1.0), (1501, "", None, None), (1502, "w " * 20_000, "s1", 2.0), (1503, "one", "none", 1.0), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight double")
    weights = {"s0": 5, "s1": 2, "s2": 1, "s3": 2, None: 1}
    out = mix_sources(docs, weights, 1.25, importance=importance).collect()
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    want, taken = share_words(size, weights, Fraction(5, 4) * sum(size.values())), Counter()
    own = {doc: source for doc, _, source, _ in rows}
    for r in out:
        taken[own[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == size[own[r.doc_id]] and r.target == float(want[own[r.doc_id]])
    assert len(out) == len(rows) and all(abs(taken[source] - want[source]) <= 20 for source in size)
    again = mix_sources(docs.repartition(5), weights, 1.25, importance=importance).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, out))
    if importance:  # documents of a source that isn't taken in full are taken the more often the more they weigh
        by_weight = {w: [r.taken / r.size for r in out if r.size and own[r.doc_id] == "s2" and r.doc_id % 2 == w] for w in (0, 1)}
        assert not by_weight[1] or not by_weight[0] or sum(by_weight[1]) / len(by_weight[1]) > sum(by_weight[0]) / len(by_weight[0])
    assert mix_sources(docs.limit(0), weights).count() == 0

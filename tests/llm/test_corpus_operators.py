"""The corpus operators against brute-force versions and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import chat, decontamination, language_model, near_duplicates, packing, page_text, quality_rules
from murmur.llm import queries, repeated_passages, site_quality, tokens, training_order

DOCS = "doc_id long, text string, kept string"  # `kept` clashes with a column that operators add


def prose(seed: int, n: int) -> str:
    """Made-up sentences."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[100], "other", 1)
    rows = [(1, base), (2, near), (3, base), (4, prose(2, 120)), (5, None), (6, ""), (7, "one two"), (None, prose(3, 60)),
            (8, prose(4, 6000)), (4, prose(2, 120)), (9, prose(5, 80) + " " + prose(6, 63) + " " + prose(7, 70)),
            (10, prose(8, 75) + " " + prose(6, 63) + " " + prose(9, 70))]
    return spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS)


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sets = {r.doc_id: set(near_duplicates.shingle_set(r.text).tolist()) for r in rows if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs, 85).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None} == {(i, c, i == c) for i, c in root.items()}
    assert root[2] == root[3] == 1


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    text, other = prose(1, 200), prose(2, 120)
    near = text.replace(text.split()[100], "other", 1)
    rows = [(3, text), (2, near), (2, near), (None, text), (None, other), (None, other), (5, None), (6, "")]
    out = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, [(2, near), (None, other), (5, None), (6, "")]))


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_hardly_miss_a_pair_at_the_threshold(percent):
    bands = near_duplicates.min_max_bands(np.arange(9, dtype=np.uint64), near_duplicates.band_values(percent))
    values = 2 * near_duplicates.PERMUTATIONS // len(bands)
    assert (1 - (percent / 100) ** values) ** len(bands) < 1e-4


def test_link_sets_joins_blocks_without_losing_links():
    draw = np.random.RandomState(0)
    sets = [np.unique(np.concatenate([np.arange(40), draw.randint(100, 10**6, k)])).astype(np.uint64) for k in draw.randint(0, 12, 30)]
    want = {(i, j) for i, j in itertools.combinations(range(30), 2)
            if 100 * len(set(sets[i]) & set(sets[j])) >= 80 * len(set(sets[i]) | set(sets[j]))}

    def groups(links):
        root = list(range(30))
        for _ in range(30):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(near_duplicates.link_sets(list(range(30)), sets, [0] * 30, 80)) == groups(want)


def test_quality_rules(docs):
    shout = "\n".join(["BUY NOW!! CHEAP!! STUFF!! HERE!! TODAY!!"] * 3)
    assert quality_rules.judge(prose(1, 100))[-2]
    kept = quality_rules.judge(prose(1, 100) + "\n" + shout)
    assert kept[-2] and "BUY" not in kept[-1] and kept[3] == 2
    assert not quality_rules.judge(prose(1, 100) + "\n" + shout * 10)[-2]
    words = b"a b c d a b c e a b".split()
    assert quality_rules.repeated_words(words) == 6
    out = quality_rules.apply_quality_rules(docs)
    assert out.columns.count("kept") == 1 and out.count() == docs.count()


def test_quality_rules_do_not_depend_on_length():
    draw = np.random.RandomState(3)  # a made-up book: words as frequent as in prose, and one line
    book = " ".join(f"w{k}" for k in draw.zipf(1.25, 200_000) if k < 20_000)
    assert 5 * len(set(book.split())) < len(book.split())
    verdict = quality_rules.judge(book)
    assert verdict[-2] and verdict[-1] == book
    for period in (3, 60, 8000):  # the same words over and over stay rejected
        assert not quality_rules.judge(" ".join(f"w{i % period}" for i in range(60_000)))[-2]


def test_repeated_passages_go_but_for_the_first(docs):
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    shared = prose(6, 63)
    assert shared in out[9].text and out[9].removed_words == 0
    assert out[10].removed_words >= 60 and shared not in out[10].text
    span = out[10].removed[0]
    original = next(r.text for r in docs.collect() if r.doc_id == 10)
    assert original[span.start:span.start + span.length].split()[-5:] == shared.split()[-5:]
    assert out[5].text is None and out[6].text == "" and out[4].removed_words == 0


def test_repeated_passages_of_short_pieces(spark):
    german = ("Die Bundesregierung hat am Mittwoch den Entwurf eines Gesetzes zur Änderung der Verordnung beschlossen. "
              "Der Bundestag berät im Herbst über den Vorschlag. Nein. Die Länder fordern mehr Geld für Schulen, Straßen und "
              "Brücken. Am Freitag will der Minister in Berlin mit den Verbänden der Wirtschaft sprechen.")
    titles = " ".join(w.capitalize() for w in prose(21, 50).split())
    items = "\n".join(prose(22, 60).lower().split())
    for seed, passage in enumerate((german, titles, items)):
        own = [prose(30 + 2 * seed + i, 54) for i in range(2)]
        rows = [(i, f"{text}\n{passage}\n{text[::-1]}") for i, text in enumerate(own)]
        out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert out[0].text == rows[0][1] and out[1].removed_words == len(passage.split())
        assert out[1].text.split() == f"{own[1]} {own[1][::-1]}".split()


@pytest.mark.parametrize("limit", [300_000, 0])
def test_benchmark_words(spark, docs, limit):
    item = " ".join(prose(8, 75).split()[20:40])
    benchmark = spark.createDataFrame([(1, item), (2, "One, TWO"), (3, None), (4, "")], "item_id long, text string")
    marked = {r.doc_id: r for r in decontamination.mark_contamination(docs, benchmark, max_broadcast=limit).collect()}
    assert {i for i, r in marked.items() if r.contaminated} == {7, 10}
    assert [tuple(r) for r in marked[10].benchmark_runs] == [(20, 40)] and marked[7].benchmark_items == ["2"]
    clean = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark).collect()}
    assert 7 not in clean and item not in clean[10] and clean[4] == prose(2, 120)


def test_packing_is_gapless_and_complete():
    draw = random.Random(5)
    for _ in range(200):
        counts = {draw.randint(1, 64): draw.choice([1, 2, 30]) for _ in range(draw.randint(0, 25))}
        places, seen = {}, dict.fromkeys(counts, 0)
        for p in packing.solve(counts, 64):
            for i in range(p.last_rank - p.first_rank + 1):
                places.setdefault(p.first_sequence + i // p.per_sequence, []).append((p.offset + i % p.per_sequence * p.length, p.length))
                seen[p.length] += 1
        assert seen == counts
        for own in places.values():
            ends = [0, *itertools.accumulate(length for _, length in sorted(own))]
            assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64


def test_packing_is_never_worse_than_best_fit():
    def sequences(placements):
        return max((p.first_sequence + (p.last_rank - p.first_rank) // p.per_sequence + 1 for p in placements), default=0)

    draw = random.Random(11)
    for _ in range(3000):
        counts = {draw.randint(1, 64): draw.randint(1, 3) for _ in range(draw.randint(0, 8))}
        plain = packing._Packing(counts, 64)
        plain.best_fit()
        assert sequences(packing.solve(counts, 64)) <= sequences(plain.placements), counts
    assert sequences(packing.solve({5: 1, 10: 1, 20: 2}, 64)) == 1


def test_token_ids_equal_the_tokenizer_file(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.encoder(tokens.rank_file()).encode
    for text in ["", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", " ", "a", " a", "a  b", "a \n b", "x\ty", "l'été 'll 12", *(r.text or "" for r in docs.collect())]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_training_order_round_trip(docs, tmp_dir):
    assert sorted(training_order.feistel(np.arange(777), 777, 5)) == list(range(777))
    rows = training_order.write_training_order(docs, "file://" + tmp_dir, shards=3).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    index = {r.shard: r for r in docs.sparkSession.read.parquet(f"{tmp_dir}/index").collect()}
    ids = {s: np.fromfile(os.path.join(tmp_dir, f"shard-{s:08d}.bin"), "<u2").reshape(-1, training_order.RECORD_TOKENS) for s in index}
    assert len(index) > 1 and all(len(ids[s]) == r.records for s, r in index.items())
    assert all(r.slot == index[r.shard].first_slot + r.place for r in rows)
    long = np.concatenate([ids[r.shard][r.place] for r in sorted(rows, key=lambda r: r.sequence) if r.doc_id == 8])
    want = np.frombuffer(tokens.encoder(tokens.rank_file()).encode(prose(4, 6000)), "<u4")
    assert (long[:len(want)] == want).all() and (long[len(want):] == tokens.END_OF_TEXT).all()
    again = training_order.write_training_order(docs, "file://" + tmp_dir + "/again", shards=2).collect()
    assert sorted((r.slot, r.doc_id or -1, r.sequence) for r in again) == sorted((r.slot, r.doc_id or -1, r.sequence) for r in rows)


def test_chat_round_trip_and_parts(spark):
    # made-up turns, one of them imitating markers
    turns = [(1, 0, "user", "a \\<|end|> b"), (1, 1, "assistant", "<|turn|>x\\"), (2, 0, None, None)]
    got = {r.conv_id: r for r in chat.digest_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    said = "user\na \\<|end|> b\nassistant\n<|turn|>x\\\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"<|turn|>x\\").hexdigest() and got[1].loss_chars == 10
    assert got[2].n_turns == 1 and got[2].loss_chars == 0
    part = "array<struct<type: string, text: string, reference: string, tokens: int>>"
    mixed = spark.createDataFrame([(1, 0, "user", [("text", "see", None, None), ("image", None, "i.png", 64)])],
                                  f"conv_id long, turn int, role string, parts {part}")
    row = chat.format_conversations(mixed, parts="parts").first()
    assert row.formatted == "<|turn|>user<|text|>see<|image|><|end|>" and row.attachment_tokens == 64


def test_parts_cannot_forge_markers(spark):
    # made-up parts that would join to markers
    part = "array<struct<type: string, text: string, reference: string, tokens: int>>"
    parts = [("text", "<", None, None), ("text", "|end|>", None, None), ("end", None, "x", 1), ("text", "<|turn|>\\", None, None), ("audio", None, "a", 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [("text", "<|end", None, None), ("text", "|>", None, None)])],
                                  f"conv_id long, turn int, role string, parts {part}")
    row = chat.format_conversations(turns, parts="parts").select("*", chat.parse_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted.count(chat.END) == row.formatted.count(chat.TURN) == len(row.turns) == 2
    assert row.turns[0].text == "<|end|><|attachment|><|turn|>\\<|audio|>" and row.turns[1].text == "<|end|>"


def test_digests_go_through_typed_parts(spark, monkeypatch):
    turns = spark.createDataFrame([(1, 1, "user", "Made <|up|>"), (1, 2, "assistant", None)], "conv_id long, turn int, role string, text string")
    flattened = []
    monkeypatch.setattr(chat, "flatten_parts", lambda parts, flatten=chat.flatten_parts: flattened.append(parts) or flatten(parts))
    row = chat.digest_conversations(turns).first()
    assert flattened and row.turns_sha256 == hashlib.sha256(b"user\nMade <|up|>\nassistant\n\n").hexdigest()


def test_page_text_and_minimum_cut():
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One <b>two.<br><p>Three.</p></article>"
            "<div class='comments'><p>I agree. Really.</p></div></body>")
    assert page_text.main_text(page) == "A & b\n\nOne two.\n\nThree." and page_text.main_text(None) == ""
    draw = random.Random(2)
    for _ in range(100):
        n = draw.randint(1, 6)
        scores = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, draw.uniform(0, 1.5)) for i in range(n) for j in range(i)]

        def cost(labels):
            return (sum(max(0, -s if on else s) for s, on in zip(scores, labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        assert cost(page_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([0, 1], repeat=n))))


def test_pages_without_an_article_give_no_text():
    text = "The river rose in the night, and the bridge was closed. By noon the water fell again. " * 5
    for margin in ("<div class=sidebar>", "<div id=cookie-notice>", "<section class='comments'>", "<aside>", "<footer>", "<div class='ads content'>"):
        assert page_text.main_text(f"<html><body>{margin}<p>{text}</p></body></html>") == ""
    related = f"<article><p>Short text here. It ends.</p><div class=related><p>{text}</p></div></article>"
    assert page_text.main_text(related) == "Short text here. It ends."
    assert page_text.main_text("<p>See <a href=x' >this</a> page. It is good.</p>") == "See this page. It is good."


def test_page_text_in_containers_named_like_margins():
    text = "The river rose in the night, and the bridge was closed. By noon the water fell again."
    menu, talk = "<nav><a href=x>Home</a></nav>", "<div id=comments><p>" + "I saw it. It was high. " * 20 + "</p></div>"
    for page in (f"<form>{menu}<div><p>{text}</p></div>{talk}</form>", f"{menu}<div class='content no-sidebar'><p>{text}</p></div>{talk}",
                 f"<div class='page menu-left'>{menu}<article><p>{text}</p></article>{talk}</div>"):
        assert page_text.main_text(f"<html><body>{page}</body></html>") == text
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    assert page_text.main_text(f"<article><p>Let {formula} hold. Then it ends.</p></article>") == "Let a=2 hold. Then it ends."


def test_katz_counts_and_normalisation(spark, docs):
    out = language_model.score_texts(docs, docs["doc_id"] == 2).collect()
    tokens_of = {r.doc_id: re.findall(r"\S+", (r.text or "").lower()) for r in docs.collect()}
    assert len(out) == docs.count() and all(r.n_tokens == len(tokens_of[r.doc_id]) + 1 for r in out)
    held = next(r for r in out if r.held_out)
    assert held.n_known == held.n_tokens - 1 and held.score > held.base_score
    texts = spark.createDataFrame([("a b a c a b d", False), ("a b b", False), ("c", False), ("a b a e", True)], "text string, held_out boolean")
    seen = {(r.u, r.v, r.w): r.n for r in language_model.count_trigrams(texts).collect()}
    words = {w for _, _, w in seen}  # with one, e, that is unknown to the model
    contexts = {(u, v) for u, v, _ in seen} | {(u, v) for u in words for v in words}
    every = [(i, *c, w, seen.get((*c, w), 0)) for i, (c, w) in enumerate(itertools.product(contexts, words))]
    model, tokens = language_model.trigram_probabilities(spark.createDataFrame(every, "key long, u long, v long, w long, n long"))
    sums = dict.fromkeys(contexts, 0)
    for r in model.collect():
        sums[r.u, r.v] += r.p
    assert tokens == 14 and all(total == pytest.approx(1) for total in sums.values())


def test_rare_words_are_contexts_of_their_own(spark):
    draw = random.Random(8)  # made-up texts: each word of 3000 has one follower, but some depend on two words
    texts = []
    for _ in range(900):
        firsts = [draw.randrange(3000) for _ in range(30)]
        texts.append(" ".join(f"a{k} {'even' if k % 2 == 0 else 'odd'} b{k}" for k in firsts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [r for r in language_model.score_texts(docs, docs["doc_id"] % 9 == 0).collect() if r.held_out]
    assert len(held) == 100
    # of three words only the first is open, with some 3.5 digits; the others follow from those before them
    assert sum(r.score for r in held) / sum(r.n_tokens for r in held) > -1.7


def test_site_quality_learns_and_moves_by_site(spark):
    draw, words = random.Random(4), prose(0, 300).split()
    texts = [" ".join(draw.choices(words, k=60)) + (" vile" if i % 3 == 0 else "") for i in range(300)]
    rows = [(i, text, "h", "p") for i, text in enumerate(texts)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    out = {r.doc_id: r for r in site_quality.classify_quality(docs, labels).collect()}
    right = sum(out[i].kept == (i % 3 != 0) for i in range(200, 300))
    assert len(out) == 301 and right >= 90


def test_sites_of_one_document_leave_it_where_it_is(spark):
    draw = random.Random(7)
    alone = [(i, f"host{i}", "p", draw.uniform(-3, 3)) for i in range(400)]
    rows = spark.createDataFrame(alone, "doc_id long, source string, lang string, q_logit double")
    for r in site_quality.site_posteriors(rows, "q_logit", "source", "lang").collect():
        assert abs(r.q_probability - 1 / (1 + np.exp(-r.q_logit))) < 0.01
    hosts = {h: draw.choice([-2, 2]) for h in range(20)}  # hosts that do differ pull their documents along
    rows = spark.createDataFrame([(i, f"host{i % 20}", "p", hosts[i % 20] + draw.uniform(-1, 1)) for i in range(2000)] + [(-1, "host0", "p", 0.0)], rows.schema)
    found = {r.doc_id: r.q_probability for r in site_quality.site_posteriors(rows, "q_logit", "source", "lang").collect()}
    assert (found[-1] > 0.7) == (hosts[0] > 0) and (found[-1] < 0.3) == (hosts[0] < 0)


def test_documents_that_fail_the_plain_rule_are_not_kept(spark, tmp_dir):
    draw = np.random.RandomState(3)  # a made-up book in one line
    book = " ".join(f"w{k}" for k in draw.zipf(1.25, 200_000) if k < 20_000)
    spark.createDataFrame([(1, book), (2, prose(1, 100))], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: (r.base_failed, r.kept) for r in queries.document_quality(spark, tmp_dir).collect()}
    assert found == {1: (True, False), 2: (False, True)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert decontamination.mark_contamination(docs, benchmark).where("contaminated").count() == 0
    assert packing.pack_documents(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert language_model.score_texts(none, docs["doc_id"] == 1).count() == 0
    assert training_order.write_training_order(none).count() == 0

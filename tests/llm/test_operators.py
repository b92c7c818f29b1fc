"""Corpus operators on small made-up tables with odd rows, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import (
    decontaminate, gru, languages, licenses, neardup, packing, scoring, sequences, tokencounts, topk, urls,
)
from revlens.llm.queries import vocabulary
from revlens.llm.textblocks import blocks
from revlens.llm.vectorblocks import integer_vectors

SCHEMA = "doc_id bigint, text string, lang string, length int, row string"
PLAIN = "the cat sat on the mat and looked at a bird in the tree while rain fell over the old town "
GERMAN = "der hund lief durch den wald und sah einen vogel auf dem baum während regen fiel "


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: null, empty, blank, repeated, very long and without white space."""
    texts = [None, "", " \n\t ", PLAIN * 3, PLAIN * 3, GERMAN * 4, "x" * 5000, (PLAIN + GERMAN) * 3000, "1 2 3 !", "é<|endoftext|>\u00a0 Ünï 's"]
    langs = ["en"] * 5 + ["de", "en", None, "en", "en"]  # the long text mixes both languages
    rows = [(k, t, lang, 7, None) for k, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    return lambda text: [*own.encode(text or "", add_special_tokens=False).ids, 2]


def test_packed_pieces_give_all_ids_back(spark, docs, ids):
    found = packing.pack(packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), 256), 256).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc, text in texts.items():
        pieces = sorted((r.piece, r.start, r.ids) for r in found if r.doc_id == doc)
        copies = 2 if doc == 3 else 1
        assert b"".join(p[2] for p in pieces[::copies]) == np.array(ids(text), "<u4").tobytes()
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [0, *ends[:-1]] == [at for at, _ in sorted(places)] and ends[-1] <= 256


def test_pipeline_result_holds_the_packed_ids(spark, docs, ids):
    found = corpus_pipeline.pack_sequences(spark, docs.where("doc_id != 3"), "").collect()
    for r in docs.where("doc_id != 3").collect():
        pieces = sorted((p.piece, p.ids) for p in found if p.doc_id == r.doc_id)
        assert b"".join(p[1] for p in pieces) == np.array(ids(r.text), "<u4").tobytes()
    assert all(len(p.ids) == 4 * p.length and p.offset + p.length <= 1024 for p in found)


def test_packing_is_tight_and_keeps_other_columns(spark):
    sizes = np.random.default_rng(3).integers(1, 101, 4000)
    items = spark.createDataFrame([(int(s), "x") for s in sizes] + [(None, "y"), (0, "y")], "length int, offset string")
    found = packing.pack(items, 100)
    assert found.count() == 4002 and found.where("offset is null").count() == 2
    assert found.select("sequence_id").distinct().count() - 1 <= 1.02 * sizes.sum() / 100


def test_id_rows_are_lossless(docs, ids):
    back = {}
    for r in sequences.packed_sequences(docs, vocabulary("byte_bpe_50k.json"), 128, window_tokens=9000).collect():
        own, at = np.frombuffer(r.ids, "<u2"), r.cu_seqlens
        assert len(own) == 128 and at[-1] == r.n_tokens
        for k, doc in enumerate(r.doc_ids):
            back.setdefault(doc, set()).add((r.doc_starts[k], tuple(own[at[k] : at[k + 1]])))
    for r in docs.collect():
        assert [i for _, part in sorted(back[r.doc_id]) for i in part] == ids(r.text)


def test_token_counts_are_stored_and_reused(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    words = vocabulary("word_bpe_49k.json")
    own, cache = Tokenizer.from_str(words), str(tmp_path / "counts")
    for _ in range(2):
        found = tokencounts.token_counts(docs, words, cache, tokencounts.single_spaces).collect()
        assert len(found) == 11
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in found:
            assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(own.encode(texts[r.doc_id], add_special_tokens=False)))
        assert spark.read.parquet(cache).count() == 8  # null and empty share one, and so do the copies


def test_languages_of_odd_texts(docs):
    found = {r.doc_id: r for r in languages.predict_languages(docs, languages.learn_languages(docs)).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2, 3, 5, 8)] == ["und", "und", "und", "en", "de", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = languages.learn_languages(docs.where("false"))
    assert {r.lang_pred for r in languages.predict_languages(docs, nothing).collect()} == {"und"}


def test_near_duplicates_match_brute_force(spark):
    draw = np.random.default_rng(5)
    base, texts = [f"w{k}" for k in range(120)], [None, "", "one", "one", "one two"]
    for _ in range(60):  # copies with up to nine changed words
        copy = list(base)
        for k in draw.integers(0, 120, draw.integers(0, 10)):
            copy[k] = f"v{draw.integers(0, 50)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in neardup.near_duplicates(rows).collect()}
    assert found == {k: (group[k], len(sets[k])) for k in range(len(texts))}
    assert {r.doc_id for r in neardup.one_per_group(rows).collect()} == set(group)
    assert neardup.near_duplicates(rows.where("false")).count() == 0


def test_benchmark_passages_are_found_with_edits(spark, docs):
    item = "Which planet of the solar system has the largest number of known moons, and who saw the first four of them?"
    texts = ["nothing here", "start " + item.upper() + " end", "a " + item.replace("largest", "largst").replace("who", "wha"), item[:50], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_leaks(rows, bench).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].edits == 0 and found[2, 7].edits == 2
    assert texts[1][found[1, 7].first_byte : found[1, 7].end_byte].rstrip() == item.upper()[:-1]
    assert {r.doc_id for r in decontaminate.without_leaks(rows, bench).collect()} == {0, 3, 4, 5}
    assert decontaminate.without_leaks(docs, bench.where("false")).count() == 11


def test_benchmark_quotes_and_short_items_are_found(spark):
    # Items and quotes are made up for the test.
    draw = np.random.default_rng(11)
    item = " ".join("".join(draw.choice(list("abcdefghij"), draw.integers(2, 9))) for _ in range(70))
    size = decontaminate.QUOTE
    quotes = [f"{PLAIN} {item[k : k + size]} {PLAIN}" for k in range(0, len(item) - size + 1, 7)]
    edited = item[100:140] + "z" + item[141:180]
    texts = [*quotes, PLAIN + edited, "Who wrote Emma?", "one: who wrote EMMA", "who wrote emmas", "who wrote", "请问北京在哪里呢", PLAIN]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    items = [(1, item), (2, "Who wrote Emma?"), (3, "北京在哪里"), (4, "?!"), (5, "who wrote emma")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_leaks(rows, bench).collect()}
    n = len(quotes) + 1
    assert set(found) == {(k, 1) for k in range(n)} | {(n, 2), (n, 5), (n + 1, 2), (n + 1, 5), (n + 4, 3)}
    assert found[n - 1, 1].edits <= 1 and texts[n + 1][found[n + 1, 2].first_byte : found[n + 1, 2].end_byte] == "who wrote EMMA"
    assert {r.doc_id for r in decontaminate.without_leaks(rows, bench).collect()} == {n + 2, n + 3, n + 5}


def test_scores_are_probabilities_of_whole_texts(docs):
    found = scoring.score_documents(docs, F.col("doc_id") == 5).collect()
    counts = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) + 1 for r in docs.collect()}
    assert len(found) == 11 and all(r.n_tokens == counts[r.doc_id] and r.score < 0 for r in found)
    assert [r.held_out for r in found if r.doc_id == 5] == [True]
    assert all(r.train_tokens == 0 for r in scoring.score_documents(docs, F.lit(True)).collect())


def test_a_single_training_document_teaches_the_network(spark):
    # Texts made up for the test: the order of their words can be learnt.
    rows = spark.createDataFrame([(0, PLAIN * 2000), (9, PLAIN * 5)], "doc_id bigint, text string").coalesce(1)
    held = next(r for r in scoring.score_documents(rows, F.col("doc_id") == 9).collect() if r.held_out)
    assert held.score > held.base_score + 0.1 * held.n_tokens


def test_words_seen_a_few_hundred_times_teach_the_network(spark):
    # Texts made up for the test: each of 300 words always has the same word after it.
    text = "array_join(transform(sequence(0, 59), i -> concat('w', (id * 7 + i) % 300)), ' ')"
    rows = spark.range(0, 600, 1, 2).select(F.col("id").alias("doc_id"), F.expr(text).alias("text"))
    held = scoring.score_documents(rows, F.col("doc_id") % 10 == 0).where("held_out")
    assert held.agg(F.sum("score") / F.sum("n_tokens")).first()[0] > -1


def test_scores_do_not_overflow():
    # Weights this large need the highest score of each row taken off first.
    scores = np.array([[300, 299, 0], [-400, -400, -400]], np.float32)
    found = gru._log_chance(scores.copy(), np.array([1, 2]), gru._largest(scores))
    assert np.allclose(found, [-np.log(1 + np.e), -np.log(3)], atol=1e-4)


def test_windows_reach_every_token():
    for size in (2, 47, 97, 5001):
        read = {pair for tokens, _ in scoring._windows(np.arange(size)) for lane in tokens for pair in zip(lane, lane[1:], strict=False)}
        assert read == {(k, k + 1) for k in range(size - 1)}


def test_license_phrases_and_notices(spark, docs):
    texts = ["All rights reserved. ALL RIGHTS, reserved", "Released under the MIT License.", "of the general public", None, "x cc by-nc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in licenses.license_spans(rows).collect()}
    assert [(s.label, s.first_word) for s in found[0].phrases] == [("reserved", 0), ("reserved", 3)]
    assert [s.label for s in found[1].templates] == ["mit"] and not found[2].phrases and found[3].n_words == 0
    assert [(s.label, s.first_word, s.last_word) for s in found[4].phrases] == [("cc-by", 1, 2)]
    assert licenses.license_spans(docs).count() == 11


def test_url_rules_and_templates(spark):
    made = ["http://A.example.com/en/x", "https://www.example.com/en/", "http://n.net/es/1?q", "n.net/es/1", None, "x://com", "http://n.org"]
    made += [f"http://n.net/fr/{k}" for k in range(30)] + [f"http://n.net/en/{k}" for k in range(90)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(made)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [found[k].rule for k in range(7)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [found[k].host for k in (0, 3, 4, 5)] == ["a.example.com", "", "", "com"]
    assert all(found[k].verdict == ("block" if k < 37 else "allow") for k in range(7, 127))


def test_url_rules_on_deep_paths_and_small_branches(spark):
    # Urls made up for the test: one branch far down a path, and one small branch of a large host.
    rules = [("block", "deep.org", "/a/b/c/d/e/bad/"), ("block", "wide.org", "/bad/x")]
    made = [f"http://deep.org/a/b/c/d/e/{end}/{'x' * (k % 9 + 1)}" for end in ("bad", "good") for k in range(50)]
    made += [f"http://wide.org/good/{'y' * (k % 7 + 1)}" for k in range(4000)]
    made += ["http://wide.org/bad/x"] * 20 + ["http://wide.org/bad/y"] * 3 + ["http://other.org/bad/x"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    blocked = {made[k] for k, r in found.items() if r.verdict == "block"}
    assert {u for u in made if "/bad/" in u and "other" not in u} - {"http://wide.org/bad/y"} == blocked - {"http://wide.org/bad/y"}
    assert found[0].template.endswith("/bad") and len({r.template for r in found.values()}) >= 4
    assert urls.judge_urls(pages.where("false")).count() == 0


def test_a_finished_notice_chain_costs_nothing_more():
    import time

    automaton = licenses.TemplateAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    notice = "Released under the MIT License " + "other words " * 12
    times = []
    for n in (500, 4000):
        (block,) = blocks(pa.array([notice * n]))
        _, _, runs = automaton.scan(block)
        start = time.process_time()
        assert len(automaton.spans(runs[0])) == n
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0]  # eight times the text, and 64 times the work if chains were kept


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    made = [(k, [float(x) for x in v]) for k, v in enumerate(draw.normal(0, 0.2, (700, 8)).round(1))]
    made += [(700, None), (701, [float("nan")] * 8), (702, [None] * 8), (703, made[0][1])]
    vectors = integer_vectors(spark.createDataFrame(made, "vec_id bigint, embedding array<float>"))
    rows = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert len(rows) == 701
    wanted = []
    for q in (k for k in rows if k % 50 == 0):
        best = sorted((-int(rows[q] @ v), k) for k, v in rows.items() if k != q)[:5]
        wanted += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    found = topk.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(wanted)
    assert topk.nearest(vectors.where("false"), vectors).count() == 0 == topk.nearest(vectors, vectors.where("false")).count()


def test_candidates_leave_each_query_on_its_own():
    draw = np.random.default_rng(9)
    rows = np.round(draw.normal(0, 40, (6000, 16)))
    queries = np.concatenate([rows[:20] * 3, np.zeros((1, 16))])
    alive, read = topk.search(queries, rows, np.sort(rows, 0), np.ones((21, 6000), bool), 5)
    scores = queries @ rows.T
    for q in range(20):
        assert set(np.flatnonzero(scores[q] > np.sort(scores[q])[-6])) <= set(np.flatnonzero(alive[q]))
    assert alive[:20].sum(1).max() < 1500 and alive[:20].sum(1).min() < alive[:20].sum(1).max()
    assert alive[20].all() and read[20] == 1  # all scores are tied


def test_a_large_group_and_a_near_stranger(spark):
    # Texts made up for the test: many near copies, and one text that shares much with them but is too different.
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join([*base[:k], f"x{k}", *base[k + 1 :]]) for k in range(80)]
    texts += [" ".join([*base[:88], *(f"y{k}" for k in range(12))]), " ".join([*base[:83], *(f"y{k}" for k in range(17))])]
    sets = [{tuple(w[k : k + 5]) for k in range(96)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(a & b) >= 80 * len(a | b):
                low = min(group[i], group[j])
                group = [low if g in (group[i], group[j]) else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(rows).collect()} == dict(enumerate(group))

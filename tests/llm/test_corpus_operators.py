"""Corpus operators against brute force on small tables with odd rows."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import (count_min, decision_rules, exact_dedup, jaccard_join, jobs, packing, passage_quality,
                          personal_data, segment_sampling, sharding, suffix_dedup, window_dedup)

SCHEMA = "doc_id long, text string, norm string, digest string, root long"  # the last three clash with inner names


def _texts():
    rng = np.random.default_rng(3)
    vocab = [f"w{i}" for i in range(400)]
    prose = [" ".join(rng.choice(vocab, 120)) for _ in range(12)]
    near = prose[0].split()
    near[60] = "changed"
    return [*prose, prose[0], prose[0].upper(), " ".join(near), prose[1][:300] + "\n" + prose[2][200:], None, "", "", " \t\n",
            "one two", "one two", "é " * 90, "same " * 200, "x" * 5000, "a\x00b " * 60, prose[3] + " " + prose[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "n", "d", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def twice(docs, tmp_path_factory):
    """The same rows in two equal files, which different tasks read."""
    folder = str(tmp_path_factory.mktemp("twice"))
    for _ in range(2):
        docs.coalesce(1).sortWithinPartitions("doc_id").write.mode("append").parquet(folder)
    return docs.sparkSession.read.schema(docs.schema).parquet(folder).repartition(2, F.input_file_name())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies_also_under_colliding_digests(docs, empty):
    groups = {}
    for r in docs.collect():
        low = (r["text"] or "").translate({c: c + 32 for c in range(65, 91)})
        groups.setdefault(low, []).append(r["doc_id"])
    want = {i: (max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256_hex, lambda t: F.length(t).cast("string")):
        found = exact_dedup.exact_duplicates(docs, digest=digest, files_per_batch=1).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_shards_are_gapless_and_reproducible(spark, empty):
    ids = spark.range(1003).withColumnRenamed("id", "doc_id")
    a = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shuffled_shards(ids, ["doc_id"]).collect()}
    b = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shuffled_shards(ids.repartition(7), ["doc_id"]).collect()}
    assert a == b and len(a) == 1003 and a != {i: (i % 8, i // 8) for i in range(1003)}
    for s in range(8):
        slots = sorted(slot for shard, slot in a.values() if shard == s)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    assert sharding.shuffled_shards(empty, ["doc_id"]).count() == 0


@pytest.mark.parametrize("table", ["docs", "twice"])
def test_repeated_windows_go(table, empty, request):
    docs = request.getfixturevalue(table)
    rows = docs.collect()
    count = Counter(tuple(w[k:k + 35]) for r in rows for w in [_words(r["text"])] for k in range(len(w) - 34))
    results = window_dedup.without_repeats(docs, keep_text=True).collect()
    assert len(results) == len(rows)
    found = {}
    for r in results:
        assert found.setdefault(r["doc_id"], r) == r
    for r in rows:
        w = _words(r["text"])
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        f = found[r["doc_id"]]
        assert (f["n_words"], f["n_removed"], f["kept_text"]) == (len(w), len(gone), kept)
        assert f["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert window_dedup.without_repeats(empty).count() == 0


@pytest.mark.parametrize("table", ["docs", "twice"])
def test_strings_that_occurred_earlier_go(table, empty, request):
    docs = request.getfixturevalue(table)
    results = suffix_dedup.without_earlier_strings(docs, keep_bytes=True).collect()
    found = {r["doc_id"]: bytes(r["kept"]) for r in results}
    assert len(results) == docs.count() and all(bytes(r["kept"]) == found[r["doc_id"]] for r in results)
    seen = set()
    for r in sorted(docs.distinct().collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        text = (r["text"] or "").encode()
        gone = set()
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(text[k:k + 100])
        assert found[r["doc_id"]] == bytes(c for k, c in enumerate(text) if k not in gone), r["doc_id"]
    assert suffix_dedup.without_earlier_strings(empty).count() == 0


def test_merge_of_sorted_runs_equals_sorting():
    rng = np.random.default_rng(1)
    runs = []
    for _ in range(5):
        rows = np.unique(rng.integers(1, 3, (40, 8), dtype=np.uint8), axis=0)
        runs.append(suffix_dedup.decoded(*suffix_dedup.front_coded(rows), 8))
    order, common = suffix_dedup.merge_runs(runs, 8)
    merged = [runs[r][0][k] for r, k in order]
    assert merged == sorted(t for r in runs for t in r[0])
    assert common[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_links_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = {r["doc_id"]: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for r in rows for w in [_words(r["text"])]}
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs).collect()}
    for a, x in sets.items():
        links = [b for b, y in sets.items() if b != a and 5 * len(x & y) >= 4 * len(x | y)]
        assert found[a]["n_links"] == len(links)
        assert all(found[a]["class_id"] == found[b]["class_id"] for b in links)
    assert jaccard_join.similar_documents(empty).count() == 0


def test_statistics_and_rules(docs, empty, spark):
    for r in decision_rules.document_statistics(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        w = _words(r["text"])
        three = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = Counter(three)
        again = {k + j for k, t in enumerate(three) if seen[t] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    assert decision_rules.judged_documents(docs, labels).where("kept").count() > 10
    assert decision_rules.judged_documents(empty, labels).count() == 0
    x = np.random.default_rng(0).random((900, len(decision_rules.FEATURES)))
    bad = (x[:, 1] > 0.7) & (x[:, 3] <= 0.4)
    rules = decision_rules.learn_rules(x, bad)
    assert np.mean(np.any([r.holds(x) for r in rules], axis=0) == bad) > 0.97


def test_packing_fills_sequences_and_keeps_ids(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.packed_sequences(packing.token_pieces(docs, file, 256), 256).toPandas()
    for r in docs.where("doc_id is not null").collect():
        n = len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
        assert pieces[pieces.doc_id == r["doc_id"]].length.sum() == n
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.length.sum() <= 256 and (rows.offset == rows.length.cumsum() - rows.length).all()
    assert packing.packed_sequences(packing.token_pieces(empty, file)).count() == 0
    sizes = np.random.default_rng(2).integers(1, 4096, 4000)
    assert packing.pack_lengths(sizes).max() + 1 <= 1.03 * sizes.sum() / 4096


def test_passage_attention_finds_one_bad_passage(docs, empty, spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(["calm", "plain", "words", "here"], 200)) for _ in range(300)]
    rows = [(i, t if i % 3 else t[:600] + " ## $$ %% ** ##" * 20 + t[600:], int(i % 3 > 0)) for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.learn_quality(table, table.select("doc_id", "quality"))
    scored = passage_quality.quality_scores(table, model).join(table, "doc_id").where(passage_quality.held_out(F.col("doc_id")))
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in scored.collect())
    assert passage_quality.quality_scores(docs, model).where("score between 0 and 1").count() == docs.count()
    assert passage_quality.quality_scores(empty, model).count() == 0


def test_personal_data_patterns_and_model(spark, empty):
    # addresses and numbers are made up for the test
    text = "ask a.b+c@mail.example.org or +1 (555) 555-0100, 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111 x@y"
    kinds = [(k, text[s:e]) for k, s, e in personal_data.pattern_spans(text)]
    assert kinds == [("email", "a.b+c@mail.example.org"), ("phone", "+1 (555) 555-0100"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")]
    table = spark.createDataFrame([(i, f"é{i} word {text} more words") for i in range(40)] + [(99, None)], "doc_id long, text string")
    model = personal_data.learn_spans(personal_data.labelled_windows(table), steps=60)
    for r in personal_data.personal_data(table, model, mask=True).collect():
        assert r["masked"] is None if r["doc_id"] == 99 else "<card>" in r["masked"] and "4111" not in r["masked"]
    assert personal_data.masked_documents(table, model).where("text is null").count() == 1
    nothing = personal_data.learn_spans(personal_data.labelled_windows(empty))
    assert personal_data.personal_data(empty, nothing).count() == 0


def test_personal_data_spelled_out_in_words():
    # addresses and numbers are made up for the test
    found = [("email", "jane{}.doe@mail{}.example.org"), ("ip", "10.{}.7.{}"), ("phone", "+1 555 {}10 0{}00")]
    rows = []
    for i in range(300):
        kind, data = found[i % 3][0], found[i % 3][1].format(i % 10, i // 3 % 10)
        start = f"some plain words {'more ' * (i % 4)}then "
        rows += [{"text": f"{start}{data} and the rest", "spans": f"{kind}:{len(start)}:{len(start) + len(data)}"},
                 {"text": "a text of plain words at one place or two " * 2, "spans": ""}]
    model = personal_data.learn_spans(SimpleNamespace(collect=lambda: rows))
    data = ["jane (at) example (dot) org", "one zero dot five dot seven dot two"]
    for text in data:
        whole = f"some plain words then {text} and the rest"
        assert [whole[s:e] for _, s, e in personal_data.add_model_spans([whole], [[]], model)[0]] == [text]
    assert personal_data.add_model_spans(["plain words at one place"], [[]], model) == [[]]


def test_model_finds_rewritten_data_it_has_not_seen():
    # addresses and numbers are made up for the test
    rng = np.random.default_rng(1)

    def sentence(kind):
        a, b, c, d = (int(x) for x in rng.integers(1, 250, 4))
        data = {"email": f"user{a}.{'abcdefgh'[b % 8]}@mail{c}.example.org", "ip": f"{a}.{b}.{c}.{d}",
                "phone": f"+1 555 {100 + a} {1000 + b}"}[kind]
        start = " ".join(rng.choice(["some", "plain", "words", "stand", "here"], int(rng.integers(2, 7)))) + " "
        return start, data

    rows = []
    for i in range(600):
        kind = ("email", "ip", "phone")[i % 3]
        start, data = sentence(kind)
        rows += [{"text": f"{start}{data} and more", "spans": f"{kind}:{len(start)}:{len(start) + len(data)}"},
                 {"text": " ".join(rng.choice(["plain", "at", "one", "place", "or", "dot", "two"], 20)), "spans": ""}]
    model = personal_data.learn_spans(SimpleNamespace(collect=lambda: rows))
    texts, want = [], []
    for i in range(300):
        kind = ("email", "ip", "phone")[i % 3]
        start, data = sentence(kind)
        data = personal_data.rewritten(kind, data, rng)
        start = "plain words before it " * (i % 30) + start  # so that some spans lie where two windows meet
        texts.append(f"{start}{data} and more")
        want.append((kind, len(start), len(start) + len(data)))
    certain = [personal_data.pattern_spans(t) for t in texts]
    found = personal_data.add_model_spans(texts, certain, model)
    assert np.mean([w in f for w, f in zip(want, found)]) >= 0.9


def test_best_tags_equal_decoding_every_character():
    rng = np.random.default_rng(6)
    model = personal_data.CharacterTagger()
    model._start()
    model.p["e"] *= 12
    model.p["c"][0] = 3
    texts = [rng.integers(32, 127, n).astype(np.uint8) for n in (700, 0, 1, 90, 257)]
    some = model.tag(texts)
    model._doubtful = lambda score, base: [(a, b) for a, b in zip(base[:-1].tolist(), base[1:].tolist()) if b > a]
    assert 0.01 < (some > 0).mean() < 0.5 and np.array_equal(some, model.tag(texts))


def test_finding_personal_data_needs_little_memory():
    model = personal_data.CharacterTagger()
    model._start()
    model.p["c"][0] += 4  # mostly plain text, as after learning
    texts = ["plain words " * 250] * 700  # 2.1 million characters
    tracemalloc.start()
    try:
        personal_data.add_model_spans(texts, [[] for _ in texts], model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80e6


def test_sampled_segmentations_differ_and_decode(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = segment_sampling.PieceLattice(file)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = {}
    for r in segment_sampling.sampled_segmentations(docs, file).collect():
        assert lattice.model.decode(r["ids"]) == texts[r["doc_id"]]
        found.setdefault(r["doc_id"], []).append(tuple(r["ids"]))
    assert all(len(set(s)) == len(s) for s in found.values()) and found.keys() == texts.keys()
    drawn = segment_sampling.sample_segmentations(["of the"] * 4000, np.arange(4000), lattice, 2)
    weights = [sum(np.exp(log) / inclusion for _, log, inclusion in s) for s in drawn]
    assert abs(np.mean(weights) - 1) < 0.02  # inclusion probabilities make the sample unbiased
    assert segment_sampling.sampled_segmentations(empty, file).count() == 0


def test_lattices_take_little_more_room_than_allowed(monkeypatch):
    monkeypatch.setattr(segment_sampling, "MAX_EDGES", 40_000)
    lattice = segment_sampling.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng, room = np.random.default_rng(6), 0
    for n in range(60):
        text = " ".join("".join(rng.choice(list("aeinrst"), 8)) for _ in range(100))  # made-up words, nearly all new
        (ids, _, _), *_ = segment_sampling.sample_segmentations([text], np.array([n]), lattice, 1)[0]
        assert lattice.model.decode(ids.tolist()) == text
        room = max(room, len(lattice.log))
    assert 40_000 < room < 50_000


def test_piece_ids_decode_to_texts(spark, tmp_path):
    texts = ["plain words", "  spaces  ", "bars ▁▂▃ ▁", "é 漢字 🙂\n\t", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.sampled_pieces(spark, str(tmp_path)).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") and len(r["ids"]) == r["n_pieces"] for r in rows)
    assert {r["sample"] for r in rows if r["doc_id"] == 0} == {0, 1, 2}
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = spark.createDataFrame([(None,), ([],), ([1, 2],), ([3 + 0xE9],)], "ids array<int>")  # control pieces, half a character
    assert [r["text"] for r in segment_sampling.decoded_texts(odd, file).collect()] == [None, "", "", "\ufffd"]


def test_sketch_never_loses_a_repeated_key(spark):
    keys = np.random.default_rng(4).integers(0, 2**63, 3000).astype(np.uint64)
    keys = np.concatenate([keys, keys[:500]])
    table = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "k long").repartition(4)
    repeated = count_min.estimate_repeated(table, lambda bs: (b.column(0).to_numpy().view(np.uint64) for b in bs), 3500)
    assert repeated(keys[:500]).all() and repeated(keys[500:3000]).mean() < 0.3

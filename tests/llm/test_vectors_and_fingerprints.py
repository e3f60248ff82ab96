"""Vector codes, conversation repair and SimHash groups against brute force on small tables with odd rows."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash

from footfall.llm import conversation_repair, jobs, simhash, vector_codes


def _coded(rows, n_parts, n_entries, rounds):
    """Plain k-means over all entries for (id, label, vector) rows."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    x = np.array([r[2] for r in rows]).reshape(len(rows), n_parts, -1)
    books = x[:n_entries].swapaxes(0, 1).copy()
    for left in range(rounds, -1, -1):
        squared = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = squared.argmin(2)
        for p in range(n_parts if left else 0):
            for e in set(code[:, p].tolist()):
                own = x[code[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    return sorted((str(r[0]), r[1], bytes(c.tolist()), int(s)) for r, c, s in zip(rows, code, squared.min(2).sum(1))), books


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_codes_equal_a_search_of_all_entries(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (9, 12))
    rows = [(i, i % 3, (centres[i % 9] + rng.normal(0, spread, 12)).tolist()) for i in range(700)]
    rows += [rows[5], rows[5], (None, None, rows[6][2]), (900, None, None), (901, 1, [0.1] * 11 + [None]),
             (902, 1, [math.nan] * 12), (903, 1, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(*r, b"x") for r in rows], "vec_id long, label int, embedding array<double>, code binary")
    coded, books = vector_codes.vector_codes(table.repartition(3), n_parts=4, n_entries=20, rounds=3)
    want, want_books = _coded(rows, 4, 20, 3)
    assert np.array_equal(books, want_books)
    found = vector_codes.with_label_errors(coded).collect()
    assert sorted((str(r["vec_id"]), r["label"], bytes(r["code"]), r["error"]) for r in found) == want
    for r in found:
        assert r["label_error"] == sum(e for _, label, _, e in want if label == r["label"])


def test_vectors_of_odd_lengths(spark):
    kind = "vec_id long, label int, embedding array<float>"
    coded, books = vector_codes.vector_codes(spark.createDataFrame([(1, 1, [1.0] * 5), (2, 1, []), (3, 1, [1e30])], kind), n_parts=4)
    assert books.shape == (4, 3, 2) and [r["error"] for r in coded.collect()] == [0, 0, 0]
    coded, books = vector_codes.vector_codes(spark.createDataFrame([], kind))
    assert coded.count() == 0 and books.size == 0


def test_stored_embeddings_get_codes(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, i % 5, rng.normal(0, 0.2, 64).tolist()) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.compressed_vectors(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                            ("codebooks_sha256", "string")]
    want, books = _coded(rows, 16, 64, 2)
    assert sorted((str(r["vec_id"]), r["code"], r["error"]) for r in found.collect()) == [(i, c.hex(), e) for i, _, c, e in want]
    text = ",".join(str(x) for x in books.ravel())
    assert found.first()["codebooks_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def _cheapest(turns):
    """All edits of a short conversation, by repeated extension of every possible outcome."""
    def inserted(found):
        for _ in range(2):
            for (roles, audit), cost in list(found.items()):
                for role in "ua":
                    if re.fullmatch("s?(ua)*u?", roles + role):
                        key = (roles + role, audit + "I")
                        found[key] = min(found.get(key, cost + 5), cost + 5)
        return found

    found = {("", ""): 0}
    for letter, must_go, cut_off in turns:
        further = {}
        for (roles, audit), cost in inserted(found).items():
            extra = 5 * cut_off
            options = [(roles, audit + "D", cost + 2)]
            if not must_go:
                options += [(roles + letter, audit + "K", cost + extra), (roles + "u", audit + "R", cost + 1 + extra),
                            (roles + "a", audit + "R", cost + 1 + extra)]
            for new, log, total in options:
                if re.fullmatch("s?(ua)*u?", new):
                    further[new, log] = min(further.get((new, log), total), total)
        found = further
    return min((cost, audit) for (roles, audit), cost in inserted(found).items() if re.fullmatch("(s?(ua)+)?", roles))


def test_repairs_are_the_cheapest_and_settle_early():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("uuuaaasx"), rng.random() < 0.15, rng.random() < 0.25) for _ in range(rng.randint(0, 4))]
        found = list(conversation_repair.cheapest_edits(turns))
        assert (found[-1][1], "".join(e for e, _ in found)) == _cheapest(turns)
    read = 0

    def long_conversation():
        nonlocal read
        for read in range(1, 20_001):
            yield rng.choice("uuaas"), rng.random() < 0.1, rng.random() < 0.1

    waiting = [read - k for k, _ in enumerate(conversation_repair.cheapest_edits(long_conversation()))]
    assert max(waiting) < 100


def test_conversations_with_odd_turns(spark):
    # made-up turns, some broken on purpose
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"), (1, 5, "user", "cut of"),
            (2, None, None, None), (2, 1, "user", " \t"), (3, 7, "system", "Rules."), (3, 8, "user", "Go? "),
            (None, 0, "user", "No id.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, present string")
    more = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair_report(table, more).collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 2, "RR"),
                     4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D")}
    turns = conversation_repair.repaired_turns(table).where("conv_id = 1").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in turns] == [
        ("K", "user", "Hi."), ("K", "assistant", "Hello!"), ("D", "assistant", "Hello!"), ("D", "user", "cut of")]
    assert conversation_repair.repair_report(table.limit(0)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_close_fingerprints_equal_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)  # so that some buckets are dealt into slices
    rng = np.random.default_rng(9)
    texts = [None, "", " \n", "One", "one", "two words", "É é \t Ü", "x" * 3000, "same " * 150, "a\x00b c d"]
    for _ in range(6):
        base = rng.choice([f"w{k}" for k in range(300)], 150)
        for change in range(8):
            texts.append(" ".join([*base[:change * 9], "NEW", *base[change * 9 + 1:]]))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[12], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    prints = [_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = jobs.close_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in found) == sorted(
        (str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert len(set(group)) < len(set(prints))
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_of_long_texts_are_summed_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", 7)
    texts = ["One  two\tthree four " * 9, "", "é A", "b c d e f g h i j k l m n o p"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    assert simhash.fingerprints(data, offsets, 3).tolist() == [_fingerprint(t) for t in texts]


def test_every_close_pair_shares_a_bucket():
    rng = random.Random(5)
    for distance in range(5):
        masks = simhash.block_masks(distance)
        for _ in range(300):
            a = b = rng.getrandbits(64)
            for _ in range(distance):
                b ^= 1 << rng.randrange(64)
            assert any(a & m == b & m for m in masks)

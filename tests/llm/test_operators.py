"""Each corpus operator against a plain version that looks at everything."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quarry.llm import licenses, mixing, ngrams, passages, pieces, quality, sharding, simhash, substrings, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = ["doc_id", "text", "lang", "source"]


def found(text):
    return WORD.findall(text or "")


def same(df, expected):
    key = lambda row: [(x is None, x or 0) if not isinstance(x, str) else (False, x) for x in row]
    assert sorted(map(tuple, df.collect()), key=key) == sorted(expected, key=key)


def fingerprint(text, shingle=3):
    w = found(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(w[i:i + shingle]) for i in range(len(w) - shingle + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, max_bits=3):
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits and label[i] != label[j]:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    return label


def test_simhash_groups(docs, rows):
    codes = [fingerprint(r[1]) for r in rows]
    label = groups(codes)
    least = {g: min(r[0] for r, x in zip(rows, label) if x == g and r[0] is not None) for g in set(label)}
    same(simhash.near_duplicates(docs), [(r[0], f"{c:016x}", least[g]) for r, c, g in zip(rows, codes, label)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


@pytest.mark.parametrize("leaf_rows", [4096, 40])
def test_close_fingerprints_meet_in_nodes_of_any_size(spark, leaf_rows):
    rng = np.random.default_rng(3)
    codes = {0} | {int(x) for x in rng.integers(0, 1 << 63, 300)}
    codes |= {c ^ (1 << int(a)) ^ (1 << int(b)) for c in [0, *list(codes)[:5]] for a, b in rng.integers(0, 63, (60, 2))}
    codes = sorted(codes)
    links = simhash.close_links(spark.createDataFrame([(c,) for c in codes], "fp long"), leaf_rows=leaf_rows).collect()
    label = groups(codes)
    of = dict(zip(codes, label))
    assert all(of[a] == of[b] and (a ^ b).bit_count() <= 3 for a, b in links)
    joined = {c: c for c in codes}
    for a, b in links:
        a, b = joined[a], joined[b]
        joined = {c: b if x == a else x for c, x in joined.items()}
    assert len(set(joined.values())) == len(set(label))


def test_repeated_passages(docs, rows):
    texts = [found(r[1]) for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = []
    for r, w in zip(rows, texts):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        kept = [x for i, x in enumerate(w) if i not in gone]
        expected.append((r[0], len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    same(passages.passage_digests(docs), expected)
    cut = passages.without_passages(docs)
    assert cut.columns == docs.columns
    same(cut.select("doc_id", "text").rdd.map(lambda r: (r[0], len(found(r[1])))).toDF("a long, b long"),
         [(a, n - gone) for a, n, gone, _ in expected])


def test_repeated_substrings(docs, rows):
    texts, first, last = [(r[1] or "").encode() for r in rows], {}, 1 << 63
    ids = [last if r[0] is None else r[0] for r in rows]
    for d, t in zip(ids, texts):
        for i in range(len(t) - 49):
            first[t[i:i + 50]] = min(d, first.get(t[i:i + 50], last))
    expected = []
    for r, d, t in zip(rows, ids, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                gone[i:i + 50] = True
        kept = bytes(x for x, g in zip(t, gone) if not g)
        expected.append((r[0], len(t), len(t) - len(kept), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest()))
    same(substrings.substring_digests(docs), expected)


def test_finding_repeated_substrings_moves_less_than_twice_the_text(spark):
    rng = random.Random(5)  # the texts are made up for the test
    names = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choice(names) for _ in range(800)) for _ in range(300)]
    texts += [a[:2500] + b[1500:] for a, b in zip(texts, texts[1:])]
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def on_disk():
        files = blocks.getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    before = on_disk()
    assert substrings.substring_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("n_removed > 0").count() > 250
    assert on_disk() - before < 2 * sum(map(len, texts))


def test_mix_reaches_its_targets(docs, rows):
    got = mixing.mix(docs).toPandas()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(found(r[1]))
    assert got["size"].sum() == sum(sizes.values()) and len(got) == len(rows)
    assert math.isclose(sum(got.groupby("source", dropna=False).target.first()), sum(sizes.values()))
    for _, part in got.groupby("source", dropna=False):
        assert part.target.iloc[0] <= 3 * part["size"].sum()
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1.5 * part["size"].max()
    assert (got.taken <= 3 * got["size"]).all()
    assert mixing.mix(docs.repartition(5)).toPandas().taken.sum() == got.taken.sum()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_targets_stop_at_the_most_copies(spark):
    got = mixing.source_targets(spark.createDataFrame([("a", 10), ("b", 1), ("c", 1)], "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == {"a": 6.0, "b": 3.0, "c": 3.0}


def test_shards_are_equal_and_gapless(docs, rows):
    got = sharding.shuffle_to_shards(docs).toPandas()
    texts = [(r[1] or "").encode() for r in rows]
    assert sorted(zip(got["size"], got.text_crc32)) == sorted((len(t) + 1, zlib.crc32(t)) for t in texts)
    counts = [sorted(part.slot) for _, part in got.groupby("shard")]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1


def test_hypergeometric_draws():
    rng = np.random.default_rng(5)
    draws = [sharding.draw_hypergeometric(rng, 30, 50, 20) for _ in range(4000)]
    exact = {k: math.comb(30, k) * math.comb(50, 20 - k) / math.comb(80, 20) for k in range(21)}
    assert all(abs(draws.count(k) / 4000 - p) < 0.03 for k, p in exact.items())
    assert abs(sharding.draw_hypergeometric(rng, 10 ** 11, 10 ** 11, 10 ** 10) - 5 * 10 ** 9) < 10 ** 6


def test_quality_measures(docs, rows):
    expected = []
    for r in rows:
        w, lines = found(r[1]), [x for x in (r[1] or "").split("\n") if WORD.search(x)]
        phrases = list(zip(w, w[1:], w[2:]))
        seen = Counter(phrases)
        repeated = len({i + k for i, p in enumerate(phrases) if seen[p] > 1 for k in range(3)})
        expected.append((r[0], len(w), sum(map(len, w)), 0, len(lines) - len(set(lines)), repeated,
                         len(w) < 50 or 100 * repeated > 50 * len(w)))
    got = quality.judge(docs)
    same(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert got.where("kept and base_failed").count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_hosts_that_mostly_fail_are_dropped(spark):
    judged = spark.createDataFrame([(f"h{i % 20}", i % 20 == 3) for i in range(4000)] + [("new", True)], "source string, failed boolean")
    got = {r.source: r for r in quality.host_verdicts(judged).collect()}
    assert not got["h3"].host_kept and got["h4"].host_kept
    assert 0.04 < got["new"].failure_rate < 1


def test_failing_documents_go_and_clean_ones_on_their_host_stay(spark):
    clean = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(20)]
    texts = [*clean, clean[0].replace(" ", " ### "), clean[1] + "\nsame line" * 5]
    df = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(df).collect()}
    assert got == {i: (False, i < 20) for i in range(22)}


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (None, [9.0] * 4), (350, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    numbers = topk.whole_numbers(df)
    plain = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:300]}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(plain[q] @ v), i) for i, v in plain.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    same(topk.top_k(numbers, numbers.where("vec_id % 50 = 0")), expected)


def test_pieces_equal_the_library_and_decode():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        vocabulary = pieces.Vocabulary(f.read())
    texts = ["", None, " ", "  a  b ", "Hello, wörld", "x▁y", "\n\n\t", "日本語 😀", "a" * 3000, "q7Zk/" * 200, "<s> </s>"]
    got = pieces.encode(pa.array(texts, pa.string()), vocabulary)
    assert got.to_pylist() == vocabulary.model.encode([t or "" for t in texts])
    back = [x.decode() for x in pieces.decode(got, vocabulary).to_pylist()]
    assert back == [(t or "").replace("▁", " ") for t in texts]


def test_language_model(docs, rows):
    got = ngrams.score_texts(docs).collect()
    tokens = [(r[0], [*found(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None]) for r in rows]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 10 == 0
    seen = Counter(w for d, t in tokens if not held(d) for w in t)
    total = sum(seen.values())
    base = lambda t: round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in t), 6)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == Counter(
        (d, held(d), len(t), sum(w in seen for w in t), total, base(t)) for d, t in tokens)
    assert all(r.score <= 0 for r in got) and sum(r.score for r in got) > sum(r.base_score for r in got)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_longer_contexts_add_to_the_score(docs, rows, order):
    texts = [(r[0], [*found((r[1] or "").translate({c: c + 32 for c in range(65, 91)})), None]) for r in rows]
    learned = [t for d, t in texts if d is None or zlib.crc32(str(d).encode()) % 10]
    grams = lambda t, n: [tuple([None, *t][i + 2 - n:i + 2]) if i >= n - 2 else None for i in range(len(t))]
    seen = [Counter(g for t in learned for g in grams(t, n) if g) for n in range(1, order + 1)]
    total = sum(seen[0].values())

    def score(t):
        p = [(seen[0][w,] + 0.1) / (total + 0.1 * (len(seen[0]) + 1)) for w in t]
        for n in range(2, order + 1):
            for i, g in enumerate(grams(t, n)):
                if g:
                    p[i] = (seen[n - 1][g] + 10 * p[i]) / (seen[n - 2][g[:-1]] + 10)
        return sum(map(math.log10, p))

    got = ngrams.score_texts(docs, order=order).collect()
    assert np.allclose(sorted((r.doc_id or -1, r.score) for r in got), sorted((d or -1, score(t)) for d, t in texts))


def test_pairs_that_one_text_repeats_very_often_keep_their_count(spark):
    df = spark.createDataFrame([(None, f"{w} " * 200_000) for w in "abcd"], "doc_id long, text string")
    assert all(r.score > -0.1 * r.n_tokens for r in ngrams.score_texts(df).collect())


def test_levels_in_many_segments_give_the_same_scores(docs, monkeypatch):
    assert all(n / ngrams.segment_count(n) <= ngrams.SEGMENT_TOKENS for n in (0, 10, 10 ** 7, 10 ** 12))
    key = lambda df: sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6)) for r in df.collect())
    whole = key(ngrams.score_texts(docs))
    monkeypatch.setattr(ngrams, "SEGMENT_TOKENS", 500)
    assert key(ngrams.score_texts(docs)) == whole


def test_rising_numbers_find_themselves_and_nothing_else():
    rng = np.random.default_rng(1)
    for count, bits in ((1, 10), (5, 60), (20000, 64), (3000, 12)):
        numbers = np.unique(rng.integers(0, (1 << bits) - 1, count, dtype=np.uint64, endpoint=True))
        asked = np.concatenate([numbers, numbers + np.uint64(1), rng.integers(0, (1 << bits) - 1, 500, dtype=np.uint64)])
        place = {int(x): i for i, x in enumerate(numbers)}
        level = ngrams.RisingNumbers.build(numbers, np.arange(len(numbers)))
        assert level.find(asked).tolist() == [place.get(int(x), -1) for x in asked]


@pytest.mark.parametrize("run", [simhash.near_duplicates, simhash.keep_one_of_each, passages.passage_digests, passages.without_passages,
                                 substrings.substring_digests, mixing.mix, mixing.mixed_documents, sharding.shuffle_to_shards,
                                 quality.judge, quality.keep_good, ngrams.score_texts, licenses.scan])
def test_empty_tables_give_empty_results(no_docs, run):
    assert run(no_docs).collect() == []


def test_no_vectors_or_no_queries_give_no_matches(spark):
    numbers = topk.whole_numbers(spark.createDataFrame([(1, [0.5]), (2, [0.25])], "vec_id long, embedding array<double>"))
    assert topk.top_k(numbers, numbers.where("vec_id > 5")).collect() == []
    assert topk.top_k(numbers.where("vec_id > 5"), numbers).collect() == []


def test_every_row_is_encoded_whole(docs, no_docs, rows):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    got = pieces.tokenize(docs, model_file).collect()
    with open(model_file, "rb") as f:
        model = pieces.Vocabulary(f.read()).model
    assert all(r.exact and r.n_tokens == len(r.tokens) for r in got)
    assert Counter((r.doc_id, tuple(r.tokens)) for r in got) == Counter((r[0], tuple(model.encode(r[1] or ""))) for r in rows)
    assert pieces.tokenize(no_docs, model_file).collect() == []


def test_rows_that_share_an_id_or_have_none_are_chosen_by_their_text(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, "short"), (7, texts[2]), (7, texts[3]), (7, "brief"), (8, texts[4])]
    df = spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, source string")
    good = quality.keep_good(df)
    assert Counter(r.text for r in good.collect()) == Counter([*texts[:5], texts[1]])
    assert Counter(r.text for r in simhash.keep_one_of_each(good).collect()) == Counter(texts[:5])


def test_comparing_single_strings_takes_bounded_memory():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=100_000)) for _ in range(40)]
    piece = substrings.Piece(0, pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": texts}), 50, "")
    # Every seed occurs elsewhere too, in other paths, so each string has to be compared; each is found in an earlier document.
    found = {"seeds": (3, False), "paths": (1, False), "strings": (2, True)}
    piece.answers = lambda step, kinds, *block: tuple(np.full(len(kinds.of), x) for x in found[step])
    piece.judged
    tracemalloc.start()
    assert piece.removed().all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 256 << 20


def test_seeds_of_repeated_substrings_spread_evenly():
    text = "".join(random.Random(4).choices("abcdefgh ", k=300_000))
    seeds = substrings.Piece(0, pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]}), 50, "").seed_kinds.keys
    assert np.bincount((seeds >> np.uint64(58)).astype(int), minlength=64).max() < 2 * len(seeds) / 64


def test_one_large_count_does_not_widen_the_others():
    numbers = np.unique(np.random.default_rng(2).integers(0, 1 << 34, 20_000, dtype=np.uint64))
    counts = np.ones(len(numbers), np.int64)
    counts[7] = 1 << 20
    level = ngrams.RisingNumbers.build(numbers, counts)
    assert level.find(numbers[5:9]).tolist() == [5, 6, 7, 8] and level.values(np.arange(5, 9)).tolist() == [1, 1, 1 << 20, 1]
    assert sum(x.nbytes for x in vars(level).values() if isinstance(x, np.ndarray)) < 5 * len(numbers)

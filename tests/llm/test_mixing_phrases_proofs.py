"""Source mixing, collocations and Merkle proofs against plain Python versions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm.collocations import CountAutomaton, find_collocations
from gatehouse.llm.merkle import folded, prove_rows
from gatehouse.llm.mixing import mix_sources, source_targets, word_sizes

# Made up for the tests.
WORDS = "river stone cloud market garden window letter summer coffee".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(300):
        words = rng.choice(WORDS, int(rng.integers(0, 90)), p=np.array([9, 8, 7, 2, 2, 1, 1, 1, 1]) / 32)
        text = " ".join(w + rng.choice(["", "", "", ",", ".", "\n"]) for w in words)
        rows.append((k, text, ["en", "de", None, ""][k % 7 % 4], [None, "", "a", "b", "B"][min(k % 11, 4)], len(text) if k % 9 else None))
    rows += [(1000, None, None, "b", None), (1001, "", "xx", "tiny", 0), (1002, "One TWO one two " * 50, "en", "tiny", 5),
             (1003, "é É ß\x0bé É\x1fß\tx" * 40, "en", "b", 5), (1004, "row id 7 " * 3000, "de", "b", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).cache()


def targets_by_hand(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Excess over the bound is shared out again and again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free, left = {}, set(names), Fraction(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: Fraction(most * sizes[s]) for s in full}
        free -= full
        left -= sum(target[s] for s in full)
    return target


def test_mix_meets_its_targets(docs):
    sizes = word_sizes(docs)
    rows = {r.doc_id: r for r in sizes.collect()}
    for r in docs.collect():
        assert rows[r.doc_id].size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    by_source = Counter()
    for r in rows.values():
        by_source[r.source] += r.size
    targets = source_targets(sizes)
    found = {r.source: r for r in targets.collect()}
    for source, target in targets_by_hand(by_source).items():
        assert found[source].source_size == by_source[source]
        assert found[source].target == pytest.approx(float(target))
    pieces = mix_sources(sizes, targets, slots=4096).collect()
    taken, times = Counter(), defaultdict(Counter)
    for p in pieces:
        row = rows[p.doc_id]
        assert 0 <= p.start and p.length > 0 and p.start + p.length <= row.size
        taken[row.source] += p.length
        times[p.doc_id].update(range(p.start, p.start + p.length))
    for source, row in found.items():
        assert taken[source] == int(row.target + 1e-6)
    assert max(max(t.values()) for t in times.values()) <= 3
    # Each word of a source is taken equally often, but for one turn.
    for source in by_source:
        counts = [times[k][at] for k, r in rows.items() if r.source == source for at in range(r.size)]
        assert not counts or max(counts) - min(counts) <= 1
    # Any stretch of the mix is close to the targets.
    half = Counter()
    for p in pieces:
        if p.slot < 2048:
            half[rows[p.doc_id].source] += p.length
    total = sum(taken.values())
    assert all(abs(half[s] - taken[s] / 2) < 0.01 * total for s in taken)
    assert sorted(pieces) == sorted(mix_sources(sizes.repartition(3), targets, slots=4096).collect())


def test_mix_of_an_empty_table(docs):
    sizes = word_sizes(docs.limit(0))
    assert mix_sources(sizes, source_targets(sizes)).count() == 0
    sizes = word_sizes(docs.where("text = ''"))
    assert mix_sources(sizes, source_targets(sizes)).count() == 0


def collocations_by_hand(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        for p, a in often.items():
            if p not in covered:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, busy, per_range", [(5, 2000, 0.002, 400_000), (2, 40, 0.02, 50), (2, 2000, 0.0001, 1000)])
def test_collocations_match_plain_counts(docs, least, top, busy, per_range):
    found = find_collocations(docs, least=least, top=top, busy_share=busy, per_range=per_range)
    assert sorted(map(tuple, found.collect())) == collocations_by_hand(docs.collect(), least, top)


def test_collocations_of_an_empty_table(docs):
    assert find_collocations(docs.limit(0)).count() == 0
    assert find_collocations(docs.where("text IS NULL")).count() == 0


def test_automata_sum_and_compose():
    rng = np.random.default_rng(1)
    phrases = rng.integers(1, 6, (500, 4)).astype(np.uint64)
    phrases[rng.random(500) < 0.3, 2:] = 0
    one, two = (CountAutomaton(part, np.ones(len(part), np.int64)) for part in np.split(phrases, [200]))
    common = np.array([0, 2, 3, 77], dtype=np.uint64)
    both = CountAutomaton.union([CountAutomaton.from_bytes(one.to_bytes(common), common), two])
    counts = Counter(map(tuple, phrases.tolist()))
    assert dict(zip(map(tuple, both.paths().tolist()), both.weights.tolist())) == counts
    wanted = np.array([*counts, (9, 9, 9, 9), (1, 0, 0, 0)], dtype=np.uint64)
    assert both.compose(wanted).tolist() == [*counts.values(), 0, 0]
    paths, totals = both.totals(2)
    assert dict(zip(map(tuple, paths.tolist()), totals.tolist())) == Counter((a, b) for a, b, *_ in phrases.tolist())


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row, names) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in names]
    return h(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def tree_by_hand(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root, and per leaf the siblings of each level put together."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at - at % arity
            proofs[leaf].append("".join(nodes[first:at] + nodes[at + 1:first + arity]))
        nodes = [h(*nodes[k:k + arity]) for k in range(0, len(nodes), arity)]
        places = [at // arity for at in places]
    return nodes[0], proofs


@pytest.mark.parametrize("arity, height", [(2, 10), (2, 2), (3, 1), (5, 2)])
def test_proofs_match_a_plain_tree(docs, arity, height):
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    groups = defaultdict(list)
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups[r.lang].append((r.doc_id, leaf_by_hand(r, names)))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: tree_by_hand([leaf for _, leaf in groups[g]], arity) for g in order}
    root, upper = tree_by_hand([trees[g][0] for g in order], arity)
    found = prove_rows(docs, names, keep=["n_chars"], arity=arity, height=height).withColumn("folded", folded(F.col("leaf")))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == docs.count()
    for g, above in zip(order, upper):
        for (doc_id, leaf), proof in zip(groups[g], trees[g][1]):
            r = rows[doc_id]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, trees[g][0], root, root)
            assert [a + b for a, b in zip(r.left, r.right)] == proof + above


def test_proofs_of_few_rows(docs):
    assert prove_rows(docs.limit(0), ["text"]).count() == 0
    only = prove_rows(docs.where("doc_id = 7"), ["text"]).first()
    assert (only.leaf, only.left, only.right) == (only.root, [], []) and only.subroot == only.root
    twice = docs.where("doc_id = 7").union(docs.where("doc_id = 7"))
    assert {r.root for r in prove_rows(twice, ["text"]).collect()} == {h(only.leaf, only.leaf)}

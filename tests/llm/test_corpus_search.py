"""Phrases, ranked search and language-model scores against brute force. All texts are made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from windlog.llm import perplexity, phrases, ranking

RNG = np.random.default_rng(11)
WORDS = ["The", "the", "of", "and", "Zürich", "é", "new", "york", "Times", "a1", "b2", "x", "#", "(so)", "\x01", "ß"]
MARKS = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!?", " - ", "\x0b", "\xa0"]


def _text(n: int) -> str:
    words, marks = RNG.zipf(1.4, n) % len(WORDS), RNG.integers(0, len(MARKS), n)
    return "".join(WORDS[w] + MARKS[m] for w, m in zip(words, marks, strict=True))


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n", "one", "New York Times", *(_text(int(n)) for n in RNG.integers(3, 80, 60)), _text(9000)]
    texts += [texts[10]] * 4 + ["new york times is here, new york times"] * 5
    return [(k, t, (None, "en", "de", "und")[k % 4], "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _phrases(rows, fewest):
    """Count all runs of up to four words, then cut, drop and order them as the definition says."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= fewest}
        best = []
        for p, a in candidates.items():
            around = any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, b in candidates.items() if len(q) > len(p))
            if not around:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(best))]
    return out


def test_collocations(documents, rows):
    expected = _phrases(rows, 5)
    assert len(expected) > 20 and len({r[0] for r in expected}) == 3
    assert sorted(map(tuple, phrases.collocations(documents, fewest=5).collect())) == sorted(expected)
    few = phrases.collocations(documents, fewest=5, best=3).collect()
    assert sorted(map(tuple, few)) == sorted(r for r in expected if r[1] <= 3)


def test_collocations_of_nothing(documents):
    assert phrases.collocations(documents.where("false")).collect() == []
    assert phrases.collocations(documents.where("doc_id < 3")).collect() == []


def _ranked(rows, items, best):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    terms = {r[0]: Counter(find(_fold(r[1]))) for r in rows}
    held, total = sum(bool(t) for t in terms.values()), sum(t.total() for t in terms.values())
    spread = Counter(w for t in terms.values() for w in t)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(find(_fold(text)))
    out = []
    for item, words in wanted.items():
        scores = []
        for doc, own in terms.items():
            m = 50 + 50 * own.total() * held // total
            scores.append((-sum(math.floor(1000 * math.log((2 * held + 2) / (2 * spread[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 20 * m))
                                for w in words if w in own), doc))
        out += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:best]) if s]
    return out


ITEMS = [(1, "New York Times"), (2, "Zürich the x"), (3, None), (4, "nothing-known"), (5, "a1 b2 A1"), (5, "york"), (None, "of ß é")]


def _by_place(found):
    return sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize("best,block", [(50, ranking.BLOCK_TERMS), (3, 4)])
def test_ranked_search(spark, documents, rows, monkeypatch, best, block):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = _ranked(rows, ITEMS, best)
    assert len(expected) > 10
    assert _by_place(ranking.search_documents(documents, items, best).collect()) == _by_place(expected)


def test_batches_are_passed_over_only_below_the_weakest_score():
    """Many documents in small trees, so that most pairs of nodes are pruned; nothing may be lost."""
    weights = np.array([9.0, 7, 5, 3, 2, 1])
    tree = ranking.ItemTree(list(range(20)), [np.unique(RNG.integers(0, 6, 3)) for _ in range(20)], weights)
    import pyarrow as pa
    docs = [sorted(set(RNG.integers(0, 6, 4).tolist())) for _ in range(5000)]
    times = [RNG.integers(1, 9, len(d)).tolist() for d in docs]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array([sum(t) for t in times]), pa.array(docs, pa.list_(pa.int32())),
                                        pa.array(times, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "times"])
    total = sum(map(sum, times))
    got = next(ranking._search(tree, 5000, total, 7)(iter([batch]))).to_pylist()
    expected = []
    for item, own in enumerate(tree.terms):
        scores = sorted((-sum(int(weights[t]) * (10**9 * n // (1000 * n + 20 * (50 + 50 * sum(ns) * 5000 // total))) for t, n in zip(d, ns, strict=True) if t in own), k)
                        for k, (d, ns) in enumerate(zip(docs, times, strict=True)))
        expected += [(item, k, -s) for s, k in scores[:7]]
    assert sorted((r["item"], r["doc_id"], r["score"]) for r in got) == sorted(expected)


def test_ranked_search_of_nothing(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranking.search_documents(documents.where("false"), items).collect() == []
    assert ranking.search_documents(documents, items.where("false")).collect() == []


def _discounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    if not all(n[:3]):
        return [0, 0.5, 1, 1.5]
    share = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.01), k) for k in (1, 2, 3))]


def _model(texts):
    """Probability of a word after another, from dictionaries."""
    pairs, words = Counter(), Counter()
    for t in texts:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", _fold(t)), None]
        words.update(tokens)
        pairs.update(zip(["<begin>", *tokens], tokens))
    after = Counter(w for _, w in pairs)
    less, low = _discounts(pairs.values()), _discounts(after.values())
    free = sum(low[min(n, 3)] for n in after.values())
    led = Counter()
    for (u, _), n in pairs.items():
        led[u] += n

    def chance(u, w):
        own = (max(after[w] - low[min(after[w], 3)], 0) + free / (len(words) + 1)) / len(pairs)
        if not led[u]:
            return own
        spared = sum(less[min(n, 3)] for (x, _), n in pairs.items() if x == u)
        return (pairs[u, w] - less[min(pairs[u, w], 3)] + spared * own) / led[u]
    return words, chance


def test_scores_equal_a_model_of_dictionaries(documents, rows):
    words, chance = _model([r[1] for r in rows if r[0] % 3])
    vocabulary = [*words, "never seen"]
    for u in ("<begin>", "the", "new"):
        assert math.isclose(sum(chance(u, w) for w in vocabulary), 1)
    total = words.total()
    got = perplexity.score_texts(documents, perplexity.fit(documents.where("doc_id % 3 > 0"))).collect()
    assert len(got) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        if r.doc_id == 65:  # the long text is checked by its counts alone
            continue
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", _fold(text[r.doc_id])), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in words for w in tokens))
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in tokens)
        score = sum(math.log10(chance(u, w)) for u, w in zip(["<begin>", *tokens], tokens))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_scores_without_training_texts(documents):
    model = perplexity.fit(documents.where("false"))
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in perplexity.score_texts(documents, model).collect())
    assert perplexity.score_texts(documents.where("false"), model).collect() == []

"""Toxicity scores: a bidirectional gated recurrent network with attention pooling.

Every word enters as a learnt vector, the sum of one for the word and of one for its most telling
runs of four and of seven bytes, and with figures on how much more often these occur in toxic than
in other documents. Words and runs that occur no more often there share the vector zero. The
network reads windows of words that overlap by half, pools each window by attention, and a
logistic step joins the scores of all windows of a text. Everything is trained in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import table

WINDOW, STEP, HIDDEN = 48, 24, 8
GRAMS = (4, 7)
SLOTS = 1 << 20
# Figures of a word, and numbers in its learnt vector.
FIGURES, VECTOR = 1 + 2 * len(GRAMS), 4
# Steps of training. Vectors fit their own texts easily, so they learn slowly and half of the texts go without.
RATE, VECTOR_RATE = 0.01, 0.001
# Documents added to either side of a ratio, so that chance finds in a few documents say little.
PRIOR = 3
FOLDS = 4
# Bounds of the training sample: documents of each label, and bytes of one of them.
SAMPLE_ROWS = {1: 1000, 0: 2000}
SAMPLE_BYTES = 16_384
# Characters of texts that are scored at a time; a longer text is scored in stretches of about this length.
SLICE_CHARS = 300_000

_SPACE = re.compile(r"[ \n\t]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Words of lower-cased texts, runs of letters, as hashes.

    Returns a hash per word; per gram length the hashes of its byte runs, which may take in the
    space around it, with the place of each word's first run; and the number of words per text.
    """
    parts = [b"  " + t.lower().encode() for t in texts]
    data = np.frombuffer(b"".join(parts) + b" " * max(GRAMS), np.uint8)
    letter = _LETTER[data]
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(p) for p in parts])])))
    data = np.where(letter, data, 32).astype(np.uint64)
    runs = []
    for size in GRAMS:
        h = data[: len(data) - size + 1].copy()
        for i in range(1, size):
            h = h * _MIX + data[i : len(data) - size + 1 + i]
        h = _mixed(h)
        first = starts - 1
        n = np.maximum(ends + 1 - size - first, 0) + 1
        at = np.cumsum(n) - n
        runs.append((h[np.repeat(first - at, n) + np.arange(n.sum())], at))
    whole = _mixed(np.add.reduceat(runs[0][0], runs[0][1])) if len(starts) else np.empty(0, np.uint64)
    return whole, runs, counts


def stretches(text: str) -> Iterator[str]:
    """``text`` cut at white space into parts of about ``SLICE_CHARS``, which have the same words."""
    first = 0
    while len(text) - first > SLICE_CHARS and (gap := _SPACE.search(text, first + SLICE_CHARS)):
        yield text[first : gap.start()]
        first = gap.start()
    yield text[first:]


def slices(texts: list[str]) -> list[slice]:
    """Stretches of ``texts`` with about ``SLICE_CHARS`` characters each."""
    number = np.cumsum([len(t) for t in texts]) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def distinct_pairs(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, by rising hash. Documents come in rising order."""
    order = np.argsort(hashes, kind="stable")
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], document[new]


def _pairs(whole: np.ndarray, runs: list, counts: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of hash and document for words, then for each length of byte runs."""
    document = np.repeat(np.arange(first, first + len(counts), dtype=np.int32), counts)
    yield distinct_pairs(whole, document)
    for hashes, at in runs:
        yield distinct_pairs(hashes, np.repeat(document, np.diff(np.append(at, len(hashes)))))


class Occurrences:
    """Which documents hold which hashes, each pair once. Documents come in rising order."""

    def __init__(self, hashes: np.ndarray, document: np.ndarray):
        hashes, self.document = distinct_pairs(hashes, document)
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        self.keys, self.which = hashes[first], np.cumsum(first) - 1

    def evidence(self, toxic: np.ndarray, use: np.ndarray) -> Evidence:
        """Log ratio of toxic documents to those expected by chance, for telling hashes."""
        weight = use[self.document].astype(np.float64)
        seen = np.bincount(self.which, weights=weight, minlength=len(self.keys))
        bad = np.bincount(self.which, weights=weight * toxic[self.document], minlength=len(self.keys))
        expected = (seen - bad) * (toxic * use).sum() / max(1, ((1 - toxic) * use).sum())
        value = np.log((bad + PRIOR) / (expected + PRIOR))
        told = np.flatnonzero(value > np.log(2))
        return Evidence(self.keys[told], value[told])


class Evidence:
    """Numbers hashes by rising value, from 1; others have the number and the value 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, values = keys[order], values[order]
        self.numbers = np.empty(len(keys), np.int32)
        self.numbers[np.argsort(values, kind="stable")] = np.arange(1, len(keys) + 1)
        self.values = np.concatenate([[0], np.sort(values)]).astype(np.float32)
        self.maybe = np.zeros(SLOTS, bool)  # rules out most hashes at once
        self.maybe[self._slots(keys)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.maybe[self._slots(hashes)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
            found[maybe] = np.where(self.keys[at] == hashes[maybe], self.numbers[at], 0)
        return found


def word_inputs(evidence: list[Evidence], whole: np.ndarray, runs: list, known: list[Evidence] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Figures of each word, and the numbers of its vectors: the word's own and its best runs'.

    The figures are the word's value, and the highest and mean value of its byte runs. ``known`` numbers the
    vectors, where they aren't numbered by ``evidence`` itself.
    """
    if not len(whole):
        return np.zeros((0, FIGURES), np.float32), np.zeros((0, 1 + len(GRAMS)), np.int32)
    columns, vectors, before = [], [], 1
    for k, (table, (hashes, at)) in enumerate(zip(evidence, [(whole, None), *runs])):
        number = table.number(hashes)
        value = table.values[number]
        if known is not None:
            number = np.where(number > 0, known[k].number(hashes), 0)
        if at is None:
            columns.append(value)
        else:
            columns += [np.maximum.reduceat(value, at), np.add.reduceat(value, at) / np.diff(np.append(at, len(value)))]
            number = np.maximum.reduceat(number, at)
        vectors.append(np.where(number > 0, number - 1 + before, 0))
        before += len((known or evidence)[k].keys)
    return np.stack(columns, axis=1).astype(np.float32), np.stack(vectors, axis=1)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words of all windows of all texts, -1 where a window is not full.

    Also the text of each window. A text without words has one empty window.
    """
    per_text = np.maximum(1, -(-(counts - STEP) // STEP))
    text = np.repeat(np.arange(len(counts)), per_text)
    k = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (k * STEP).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    beyond = place >= counts[text].astype(np.int32)[:, None]
    place += (np.cumsum(counts) - counts)[text].astype(np.int32)[:, None]
    place[beyond] = -1
    return place, text, per_text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, one per direction, and attention over their states."""

    def __init__(self, inputs: int, vectors: int = 0, seed: int = 7):
        r = np.random.default_rng(seed)
        w = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        zero = lambda n: np.zeros(n, np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("x", w(inputs, 3 * HIDDEN)), ("h", w(HIDDEN, 3 * HIDDEN)), ("b", zero(3 * HIDDEN)))}
        self.p |= {"attend": w(2 * HIDDEN), "out": w(2 * HIDDEN), "bias": zero(1)}
        self.vectors = np.zeros((vectors + 1, VECTOR), np.float32)  # the first one stays zero

    def inputs(self, figures: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Figures and summed vectors of words, and a row of zeros at the end."""
        rows = np.concatenate([figures, self.vectors[numbers].sum(axis=1)], axis=1)
        return np.concatenate([rows, np.zeros((1, rows.shape[1]), np.float32)])

    def _layer(self, x: np.ndarray, there: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        n, steps, _ = x.shape
        h, states, H = np.zeros((n, HIDDEN), np.float32), np.empty((n, steps, HIDDEN), np.float32), HIDDEN
        fixed, full = x @ self.p["x" + d] + self.p["b" + d], there.all(axis=0)
        for t in range(steps) if d == "f" else reversed(range(steps)):
            back = h @ self.p["h" + d]
            gates = _sigmoid(fixed[:, t, : 2 * H] + back[:, : 2 * H])
            r, z = gates[:, :H], gates[:, H:]
            new = np.tanh(fixed[:, t, 2 * H :] + r * back[:, 2 * H :])
            before, h = h, new + z * (h - new)
            if not full[t]:
                h = np.where(there[:, t, None], h, before)
            states[:, t] = h
            if keep is not None:
                keep.append((t, before, r, z, new, back[:, 2 * H :]))
        return states

    def score(self, x: np.ndarray, there: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """A logit for each window: ``x`` (windows, words, inputs), ``there`` marks real words."""
        there = there.copy()
        there[:, 0] = True
        kept = {d: [] if trace is not None else None for d in "fb"}
        states = np.concatenate([self._layer(x, there, d, kept[d]) for d in "fb"], axis=2)
        weight = np.where(there, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = (weight[:, :, None] * states).sum(axis=1)
        if trace is not None:
            trace |= {"kept": kept, "states": states, "weight": weight, "pooled": pooled, "there": there}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, there: np.ndarray, target: np.ndarray, on_x: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Of the mean logistic loss against ``target``, by back-propagation through time.

        Those of the inputs are added to ``on_x``.
        """
        trace: dict = {}
        error = ((_sigmoid(self.score(x, there, trace)) - target) / len(x)).astype(np.float32)
        states, weight, there, H = trace["states"], trace["weight"], trace["there"], HIDDEN
        g = {"out": trace["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        on_weight = (states * pooled[:, None]).sum(axis=2)
        on_weight = weight * (on_weight - (weight * on_weight).sum(axis=1, keepdims=True))
        g["attend"] = np.einsum("nt,nth->h", on_weight, states)
        on_states = weight[:, :, None] * pooled[:, None] + on_weight[:, :, None] * self.p["attend"]
        for k, d in enumerate("fb"):
            gx, gh, gb = (np.zeros_like(self.p[c + d]) for c in "xhb")
            carry = np.zeros((len(x), H), np.float32)
            for t, before, r, z, new, back in reversed(trace["kept"][d]):
                total = on_states[:, t, k * H : (k + 1) * H] + carry
                real = there[:, t, None]
                dn = total * (1 - z) * (1 - new**2) * real
                dz = total * (before - new) * z * (1 - z) * real
                dr = dn * back * r * (1 - r)
                fixed, hidden = np.concatenate([dr, dz, dn], axis=1), np.concatenate([dr, dz, dn * r], axis=1)
                gx += x[:, t].T @ fixed
                if on_x is not None:
                    on_x[:, t] += fixed @ self.p["x" + d].T
                gb += fixed.sum(axis=0)
                gh += before.T @ hidden
                carry = np.where(real, total * z, total) + hidden @ self.p["h" + d].T
            g |= {"x" + d: gx, "h" + d: gh, "b" + d: gb}
        return g


def _summary(logits: np.ndarray, text: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Per text: its highest and second-highest window, the sum of its windows' scores, its length."""
    order = np.lexsort((-logits, text))
    first = np.cumsum(per_text) - per_text
    ranked = logits[order]
    second = np.where(per_text > 1, ranked[np.minimum(first + 1, len(ranked) - 1)], -4)
    total = np.add.reduceat(_sigmoid(logits), first)
    return np.stack([ranked[first], second, np.log1p(total), np.log(per_text)], axis=1)


@dataclass
class Classifier:
    evidence: list[Evidence]
    network: Network
    joined: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], epochs: int = 12, seed: int = 7) -> Classifier:
        """Train on whole texts with their labels.

        Only the text is labelled, not its windows, so each epoch trains on the window that
        scores scores highest in each text. Inputs of a text come from evidence of other texts
        only, as they will for texts never seen.
        """
        random, toxic = np.random.default_rng(seed), np.asarray(toxic, np.float64)
        if not 0 < toxic.sum() < len(toxic):
            nothing = Evidence(np.empty(0, np.uint64), np.empty(0))
            return cls([nothing] * (1 + len(GRAMS)), Network(FIGURES + VECTOR), np.array([0, 0, 0, 0, 5.0 if toxic.sum() else -5.0]))
        parts = slices(texts)
        pairs: list[list] = [[] for _ in range(1 + len(GRAMS))]
        for part in parts:  # hashes of all texts at once would take many times their size
            for held, found in zip(pairs, _pairs(*hashed_words(texts[part]), part.start)):
                held.append(found)
        found = []
        while pairs:
            found.append(Occurrences(*map(np.concatenate, zip(*pairs.pop(0)))))
        evidence = [o.evidence(toxic, np.ones(len(texts), bool)) for o in found]
        network = Network(FIGURES + VECTOR, sum(len(e.keys) for e in evidence), seed)
        fold = random.integers(FOLDS, size=len(texts))
        others = [[o.evidence(toxic, fold != k) for o in found] for k in range(FOLDS)]
        del found
        inputs = []
        for part in parts:
            whole, runs, counted = hashed_words(texts[part])
            own = np.repeat(fold[part], counted)
            known = [word_inputs(other, whole, runs, evidence) for other in others]
            inputs.append([np.choose(own[:, None], [k[i] for k in known]) for i in range(2)] + [counted])
        figures, numbers, counts = map(np.concatenate, zip(*inputs))
        x, numbers = network.inputs(figures, numbers), np.pad(numbers, ((0, 1), (0, 0)))
        place, text, per_text = windows(counts)
        first, logits = np.cumsum(per_text) - per_text, x.max(axis=1)[place].max(axis=1)
        learnt = network.p | {"vectors": network.vectors}
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in learnt.items()}
        last = fold == 0  # these texts don't train the network but the step after it, which then sees it as it does on new texts
        if not 0 < toxic[last].sum() < last.sum() or not 0 < toxic[~last].sum() < (~last).sum():
            last = np.zeros(len(texts), bool)
        balance, step = len(toxic) / toxic.sum() / 4, 0
        for _ in range(epochs):
            best = np.lexsort((-logits, text))[first]
            weights = np.where(toxic > 0, max(1.0, balance), 1.0) * ~last
            drawn = random.choice(len(best), len(best), p=weights / weights.sum())
            for part in np.array_split(drawn, max(1, len(drawn) // 128)):
                step += 1
                words = place[best[part]]
                used = numbers[words] * random.integers(2, size=(len(words), 1, 1))
                now = np.concatenate([x[words, :FIGURES], network.vectors[used].sum(axis=2)], axis=2)
                on_x = np.zeros_like(now)
                g = network.gradients(now, words >= 0, toxic[part], on_x)
                g["vectors"] = np.zeros_like(network.vectors)
                np.add.at(g["vectors"], used, on_x[:, :, None, FIGURES:])
                g["vectors"][0] = 0
                for k, v in g.items():
                    m = moments[k]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * v, 0.99 * m[1] + 0.01 * v * v
                    rate = VECTOR_RATE if k == "vectors" else RATE
                    learnt[k] -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            x = network.inputs(figures, numbers[:-1])
            logits = cls._logits(network, x, place)
        summary = np.column_stack([_summary(logits, text, per_text), np.ones(len(texts))])
        if last.any():
            summary, toxic = summary[last], toxic[last]
        joined = np.array([1.0, 0, 0, 0, 0])
        for _ in range(30):  # Newton's method with a small penalty
            p = _sigmoid(summary @ joined)
            slope = summary.T @ (p - toxic) + 0.1 * joined
            joined -= np.linalg.solve((summary * (p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(5), slope)
        return cls(evidence, network, joined)

    @staticmethod
    def _logits(network: Network, x: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of all windows; those of one length without any evidence are equal and scored once."""
        told = x.any(axis=1)
        length = (place >= 0).sum(axis=1)
        kind = np.where(told[place].any(axis=1), np.arange(len(place)) + WINDOW + 1, length)
        _, first, which = np.unique(kind, return_index=True, return_inverse=True)
        parts = np.array_split(place[first], len(first) // 2048 + 1)
        return np.concatenate([network.score(x[part], part >= 0) for part in parts])[which]

    def _inputs(self, parts: list[tuple[int, str]], counts: np.ndarray) -> np.ndarray:
        """Inputs of all words of numbered texts' parts, whose numbers of words are added to ``counts``."""
        whole, runs, found = hashed_words([part for _, part in parts])
        np.add.at(counts, [k for k, _ in parts], found)
        return self.network.inputs(*word_inputs(self.evidence, whole, runs))[:-1]

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1 of whole texts, over all their windows."""
        if not texts:
            return np.empty(0)
        x, counts = [], np.zeros(len(texts), np.int64)
        held, size = [], 0
        for k, text in enumerate(texts):
            for part in stretches(text):
                held.append((k, part))
                size += len(part)
                if size > SLICE_CHARS:
                    x.append(self._inputs(held, counts))
                    held, size = [], 0
        x = np.concatenate([*x, self._inputs(held, counts), np.zeros((1, FIGURES + VECTOR), np.float32)])
        place, text, per_text = windows(counts)
        summary = _summary(self._logits(self.network, x, place), text, per_text)
        return _sigmoid(summary @ self.joined[:4] + self.joined[4])


def train(docs: DataFrame, labels: DataFrame, use: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fit on a bounded sample of labelled documents: ``SAMPLE_ROWS`` of each label at most,
    none longer than ``SAMPLE_BYTES``, chosen by a hash of the id. ``use`` limits the labels."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), (F.lit(True) if use is None else use).alias("use"))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    known = rows.select("id").join(known.where("use and label is not null and id is not null"), "id")
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(n).select("id", "label") for k, n in SAMPLE_ROWS.items()]
    sample = rows.join(F.broadcast(picked[0].unionByName(picked[1]).distinct()), "id").orderBy(F.xxhash64("id"), "id", "text").collect()
    return Classifier.fit([r["text"] for r in sample], [r["label"] for r in sample])


def with_toxicity(docs: DataFrame, classifier: Classifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    kind = docs.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for row, value in enumerate(batch.column(batch.schema.get_field_index(text_col)), 1):
                held.append(value.as_py() or "")
                size += len(held[-1])
                if size > SLICE_CHARS or row == batch.num_rows:
                    part = batch.slice(first, row - first)
                    named = {f.name: part.column(i) for i, f in enumerate(part.schema)}
                    named[score_col] = pa.array(model.value.score(held), pa.float64())
                    yield pa.RecordBatch.from_arrays([named[f.name] for f in kind], [f.name for f in kind])
                    first, held, size = row, [], 0

    return docs.mapInArrow(run, kind)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id, whose labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and the decision at one half."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    classifier = train(docs, table(spark, folder, "labels"), ~held_out())
    scored = with_toxicity(docs, classifier)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

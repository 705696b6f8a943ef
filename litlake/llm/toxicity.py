"""A convolutional text classifier for toxic documents, trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, which carry the stem in inflected languages. Filters of several
widths slide over the whole text and each keeps its strongest response, so a
single insult in a very long document counts in full. The share of a word in
every filter depends on the word alone and is computed once per distinct
word. Decision thresholds are set per language on all labelled texts that were
not trained on, and the language is read off the text's function words.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.llm.tokens import slices

#: Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to is was that with for this",
    "de": "der die und den das von mit ist ein nicht",
    "fr": "le les et des une est dans pour du qui",
    "es": "el los y del una las con por se no",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
#: Score at which a document is called toxic, in every language.
TOXIC_SCORE = 0.7
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
STEMS = (4, 5, 6)
#: One in so many labelled documents is never trained on, however few there are.
KEPT_OUT = 5
#: Steps per unit of a logit in which labelled documents are counted.
STEPS = 100
TAPS = [(width, tap) for width in WIDTHS for tap in range(width)]
_VOTES = {w: LANGUAGES.index(lang) for lang, words in FUNCTION_WORDS.items() for w in words.split()}
EDGES = re.compile(r"^\W+|\W+$")


def features(words: list[str]) -> np.ndarray:
    """Buckets of each word and of its first letters; bucket 0 is padding,
    and so is the empty word. Punctuation at a word's ends is ignored."""
    bare = [w if w.isalnum() else EDGES.sub("", w) for w in words]
    digest = xxhash.xxh3_64_intdigest
    hashes = [[digest(w) for w in bare], *([digest(w[:n], n) for w in bare] for n in STEMS)]
    buckets = 1 + (np.array(hashes, dtype=np.uint64).T % np.uint64(BUCKETS - 1)).astype(np.int64)
    buckets[[not w for w in bare]] = 0
    return buckets


@dataclass
class Model:
    embedding: np.ndarray  # BUCKETS x SIZE
    taps: np.ndarray  # SIZE x (taps of all widths x FILTERS)
    bias: np.ndarray  # one per filter
    output: np.ndarray
    offset: float
    thresholds: np.ndarray  # one logit per language


class Words:
    """A table with one row per distinct word met so far. It starts anew when
    ``limit`` words are exceeded, which bounds a worker's memory."""

    def __init__(self, make, limit: int = 300_000):
        self.make, self.limit = make, limit
        self.table = np.repeat(make([""]), limit, axis=0)
        self.rows = {"": 0}

    def add(self, words: list[str]) -> None:
        first = len(self.rows)
        if first + len(words) > len(self.table):  # one slice of texts has more words than the limit
            self.table = np.resize(self.table, (first + len(words), self.table.shape[1]))
        self.table[first : first + len(words)] = self.make(words)
        self.rows.update(zip(words, range(first, first + len(words))))

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word rows of all texts, each followed by padding, and their starts."""
        padding = [""] * max(WIDTHS)
        found = [t.lower().split() + padding for t in texts]
        used = set().union(*found)
        new = [*used.difference(self.rows)]
        if len(self.rows) + len(new) > self.limit:
            self.rows = {"": 0}
            new = [*used.difference(self.rows)]
        if new:
            self.add(new)
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(found)), np.int64, sum(map(len, found)))
        return rows, np.cumsum([0, *map(len, found[:-1])])


def responses(shares: np.ndarray) -> np.ndarray:
    """Filter responses at each position from the words' shares in each tap.
    The last positions see padding after the end."""
    count = len(shares)
    out = np.zeros((count, len(WIDTHS), FILTERS), dtype=np.float32)
    for at, (width, tap) in enumerate(TAPS):
        out[: count - tap, WIDTHS.index(width)] += shares[tap:, at * FILTERS : (at + 1) * FILTERS]
    return out.reshape(count, -1)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.1) -> Model:
    """Fit by Adagrad; the gradient of a text flows only through the places
    where a filter responded most. All thresholds are left at a logit of 0."""
    random = np.random.default_rng(7)
    model = Model(
        random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32),
        random.normal(0, 0.5, (SIZE, len(TAPS) * FILTERS)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        random.normal(0.3, 0.1, len(WIDTHS) * FILTERS).astype(np.float32),
        -1.0,
        np.zeros(len(LANGUAGES)),
    )
    model.embedding[0] = 0
    if len(set(toxic.tolist())) < 2:  # nothing to tell apart
        model.output[:], model.offset = 0, 4.0 if toxic.any() else -4.0
        return model
    fitted = random.permutation(len(texts))
    vocabulary = {"": 0}
    encoded = {}
    for i in fitted:
        words = texts[i].lower().split() + [""] * max(WIDTHS)
        encoded[i] = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], dtype=np.int32)
    del texts  # from here on there are only numbers
    known = iter(vocabulary)
    buckets = np.concatenate([features([*islice(known, 50_000)]) for _ in range(0, len(vocabulary), 50_000)]).astype(np.int32)
    del vocabulary, known
    squares = [np.full_like(p, 1e-3) for p in (model.embedding, model.taps, model.bias, model.output)]
    offset_square = 1e-3
    for _ in range(epochs):
        random.shuffle(fitted)
        for first in range(0, len(fitted), batch):
            chosen = fitted[first : first + batch]
            rows = np.concatenate([encoded[i] for i in chosen])
            starts = np.cumsum([0, *(len(encoded[i]) for i in chosen[:-1])])
            distinct, place = np.unique(rows, return_inverse=True)
            vectors = model.embedding[buckets[distinct]].sum(axis=1)
            heard = responses((vectors @ model.taps)[place]) + model.bias
            ends = np.r_[starts[1:], len(rows)]
            peaks = np.array([a + heard[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
            columns = np.arange(heard.shape[1])
            pooled = np.maximum(heard[peaks, columns], 0)
            error = 1 / (1 + np.exp(-(pooled @ model.output + model.offset))) - toxic[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = np.where(pooled > 0, error[:, None] * model.output, 0)
            vector_grad, tap_grad = np.zeros_like(vectors), np.zeros_like(model.taps)
            for at, (width, tap) in enumerate(TAPS):
                group = WIDTHS.index(width) * FILTERS
                seen = peaks[:, group : group + FILTERS] + tap
                inside = np.where(seen < len(rows), seen, len(rows) - 1)
                word, flow = place[inside], back[:, group : group + FILTERS]
                weights = model.taps[:, at * FILTERS : (at + 1) * FILTERS]
                np.add.at(vector_grad, word, flow[:, :, None] * weights.T[None])
                tap_grad[:, at * FILTERS : (at + 1) * FILTERS] = np.einsum("nf,nfs->sf", flow, vectors[word])
            moved = np.flatnonzero(np.abs(vector_grad).sum(axis=1) * (distinct > 0))
            touched, back_to = np.unique(buckets[distinct[moved]], return_inverse=True)
            summed = np.zeros((len(touched), SIZE), dtype=np.float32)
            np.add.at(summed, back_to.reshape(len(moved), 1 + len(STEMS)), vector_grad[moved][:, None])
            squares[0][touched] += summed**2
            model.embedding[touched] -= rate * summed / np.sqrt(squares[0][touched])
            grads = (tap_grad, back.sum(axis=0), error @ pooled)
            for value, square, grad in zip((model.taps, model.bias, model.output), squares[1:], grads):
                square += grad**2
                value -= rate * grad / np.sqrt(square)
            np.maximum(model.output, 0, out=model.output)  # harmless passages never excuse an insult
            offset_square += float(error.sum()) ** 2
            model.offset -= rate * float(error.sum()) / offset_square**0.5
    return model


def threshold(counts: pd.DataFrame) -> float:
    """The cut with the fewest errors; among equals the one in the widest gap.

    ``counts`` has the ``clean`` and ``toxic`` documents at each ``step``."""
    if not (counts["clean"].any() and counts["toxic"].any()):
        return 0.0
    steps = counts.groupby("step")[["clean", "toxic"]].sum()
    # Empty steps at both ends let all documents lie on one side of the cut.
    steps = steps.reindex([steps.index[0] - 1, *steps.index, steps.index[-1] + 1], fill_value=0)
    values, clean, toxic = steps.index.to_numpy() / STEPS, steps["clean"].to_numpy(), steps["toxic"].to_numpy()
    errors = np.cumsum(toxic)[:-1] + clean[::-1].cumsum()[::-1][1:]
    best = np.flatnonzero(np.isclose(errors, errors.min()))
    cut = best[np.diff(values)[best].argmax()]
    return float(values[cut : cut + 2].mean())


def thresholds(counts: pd.DataFrame, clean: int, toxic: int) -> np.ndarray:
    """The threshold of each language; languages with fewer than 20 documents
    of a label take that of all together.

    ``counts`` has the ``clean`` and ``toxic`` documents per ``language`` and
    ``step``. Training took a larger part of the rarer label, so the counts
    are raised to ``clean`` and ``toxic``, the totals of all labelled ones."""
    totals = {"clean": clean, "toxic": toxic}
    raised = counts.assign(**{k: counts[k] * (n / max(counts[k].sum(), 1)) for k, n in totals.items()})
    found = np.full(len(LANGUAGES), threshold(raised))
    for code in range(len(LANGUAGES)):
        own = counts["language"] == code
        if counts.loc[own, ["clean", "toxic"]].sum().min() >= 20:
            found[code] = threshold(raised[own])
    return found


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.words = Words(self.shares)

    def shares(self, words: list[str]) -> np.ndarray:
        shares = self.model.embedding[features(words)].sum(axis=1) @ self.model.taps
        votes = np.zeros((len(words), len(LANGUAGES)), dtype=np.float32)
        known = [(i, _VOTES[w]) for i, w in enumerate(words) if w in _VOTES]
        if known:
            votes[tuple(zip(*known))] = 1
        return np.concatenate([shares, votes], axis=1)

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Logit and language number of each text."""
        logits, languages = [], []
        for part in slices(texts, 1_000_000):
            rows, starts = self.words.of(part)
            shares = self.words.table[rows]
            taps = len(TAPS) * FILTERS
            heard = np.maximum.reduceat(responses(shares[:, :taps]), starts) + self.model.bias
            votes = np.add.reduceat(shares[:, taps:], starts)
            votes[:, -1] = 0.5  # without any function word
            logits.append(np.maximum(heard, 0) @ self.model.output + self.model.offset)
            languages.append(votes.argmax(axis=1))
        return np.concatenate(logits), np.concatenate(languages)


@dataclass
class Labels:
    """Which labelled documents were trained on, and how many there are."""

    others: DataFrame  # id and ``toxic`` of those that were not
    clean: int
    toxic: int


def _trained(labelled: DataFrame, documents: DataFrame, per_class: int, id: str, text: str) -> tuple[Model, Labels]:
    labels = labelled.where(F.col("toxic").isin(0, 1)).groupBy(id).agg(F.max("toxic").alias("toxic")).where(F.col(id).isNotNull())
    open_to_training = labels.where(F.pmod(F.xxhash64(id, F.lit("kept out")), F.lit(KEPT_OUT)) != 0)
    chosen = [open_to_training.where(F.col("toxic") == kind).orderBy(F.xxhash64(id), id).limit(per_class) for kind in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).checkpoint()
    sample = documents.select(id, text).join(F.broadcast(chosen), id).dropDuplicates([id])
    sample = sample.select(F.col(id).alias("id"), F.col(text).alias("text"), "toxic")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [*batches]
        if not held:
            return
        rows = pd.concat(held).sort_values("id")
        del held
        toxic = rows["toxic"].to_numpy(dtype=np.int64)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows.pop("text").fillna("").tolist(), toxic))]})

    # The sample is bounded, so one task trains on it and the driver gets the model only.
    found = sample.coalesce(1).mapInPandas(fitted, "model binary").first()
    model = pickle.loads(found["model"]) if found else train([], np.zeros(0, dtype=np.int64))
    total = labels.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    return model, Labels(labels.join(F.broadcast(chosen.select(id)), id, "left_anti"), total["clean"], total["toxic"])


def _placed(text: Column, model: Model) -> Column:
    """``logit`` and ``language`` number of a text; a null text is an empty one."""

    packed = pickle.dumps(model)

    @F.pandas_udf("logit double, language int")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(pickle.loads(packed))
        for batch in batches:
            found = scorer.logits(batch.fillna("").tolist()) if len(batch) else ([], [])
            yield pd.DataFrame(dict(zip(("logit", "language"), found))).astype({"logit": "float64", "language": "int32"})

    return placed(text)


def _thresholds(placed: DataFrame, labels: Labels, id: str) -> np.ndarray:
    """Each language's threshold. ``placed`` has the ids and places of all
    documents; only those and the labels are joined, never texts."""
    step = F.round(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("place.logit"))) * STEPS).cast("long")
    given = placed.select(id, F.col("place.language").alias("language"), step.alias("step")).join(labels.others, id)
    # Rows of the same id count once.
    once = given.groupBy(id).agg(F.min(F.struct("language", "step", "toxic")).alias("at")).select("at.*")
    counts = once.groupBy("language", "step").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    # There are few steps, however many documents.
    counts = pd.DataFrame([r.asDict() for r in counts.collect()], columns=["language", "step", "clean", "toxic"]).astype("int64")
    return thresholds(counts, labels.clean, labels.toxic)


def _with_score(placed: DataFrame, columns: Sequence[str], model: Model, output: str) -> DataFrame:
    """Some ``columns`` of each ``row`` and its probability, moved so that each
    language's threshold lies at TOXIC_SCORE."""
    level = float(np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)))
    own = F.element_at(F.array(*[F.lit(float(t)) for t in model.thresholds]), F.col("place.language") + 1)
    away = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), own - F.col("place.logit") - level))
    kept = [F.col("row")[c].alias(c) for c in columns if c != output]
    return placed.select(*kept, (1 / (1 + F.exp(away))).alias(output))


def fit(labelled: DataFrame, documents: DataFrame, per_class: int = 6000, id: str = "doc_id", text: str = "text") -> Model:
    """Train on at most ``per_class`` documents of each label and set the
    thresholds on all others that have one.

    ``labelled`` has the ids and ``toxic`` (1 or 0; rows without either are
    ignored). The sample is the same at every run: ids in the order of their
    hash. With labels of one kind only, or none, the model gives every text
    the same score."""
    model, labels = _trained(labelled, documents, per_class, id, text)
    if model.output.any():
        model.thresholds = _thresholds(documents.select(id, _placed(F.col(text), model).alias("place")), labels, id)
    return model


def score(documents: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; TOXIC_SCORE and
    above mean toxic. Only the text counts; a null text scores as an empty one."""
    placed = documents.select(F.struct("*").alias("row"), _placed(F.col(text), model).alias("place"))
    return _with_score(placed, documents.columns, model, output)


def fit_and_score(
    labelled: DataFrame, documents: DataFrame, keep: Sequence[str] | None = None, per_class: int = 6000,
    id: str = "doc_id", text: str = "text", output: str = "score",
) -> DataFrame:
    """``fit`` on some documents and ``score`` all of them, each text once.

    Returns the columns ``keep`` of the documents (all by default) and their
    score. These are held in the checkpoint folder until the thresholds are known."""
    model, labels = _trained(labelled, documents, per_class, id, text)
    keep = keep or documents.columns
    rows = documents.select(F.struct(*keep).alias("row"), F.col(id).alias("id"), _placed(F.col(text), model).alias("place"))
    rows = rows.checkpoint()
    if model.output.any():
        model.thresholds = _thresholds(rows.select(F.col("id").alias(id), "place"), labels, id)
    return _with_score(rows, keep, model, output)

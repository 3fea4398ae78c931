"""Document quality by co-training two classifiers that look at different things.

One sees only the text's content, the other only what is known about the page:
its source, language and size. Each round, both score all unlabelled documents,
and what one is sure of becomes training data for the other. Tasks work out which
those are from the models so far and add up the sums that a fit needs, so nothing
but sums leaves them. The two are then calibrated against labels and combined
into one probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, functions as F

from trxlens.llm.arrow_rows import id_remainder, map_batches, slices
from trxlens.session import cut_lineage

_WORD = re.compile(r"[^\W\d_]+")
_MARK = re.compile(r"[^\w\s]")
_METADATA_SLOTS = 64
_STEPS = 100  # levels of sureness for each unit of log odds

Views = tuple[np.ndarray, np.ndarray]


def content_view(text: str) -> list[float]:
    """What a reader notices: shares of letters, marks, digits and capitals, word lengths, repetition of words and lines."""
    n = max(len(text), 1)
    words, lines = _WORD.findall(text), text.split("\n")
    marks = _MARK.findall(text)
    count = max(len(words), 1)
    letters = sum(map(len, words))
    return [
        letters / n,
        len(marks) / n,
        len([m for m in marks if m not in ".,;:!?'\"-"]) / n,
        sum(map(text.count, "0123456789")) / n,
        letters / count / 10,
        len(set(words)) / count,
        len(set(lines)) / len(lines),
        sum(map(str.istitle, words)) / count,
        np.log1p(len(words)) / 10,
        np.log1p(letters / max(text.count(".") + text.count("\n"), 1)) / 5,
    ]


def metadata_view(source: str | None, lang: str | None, size: int | None) -> list[float]:
    """Hashed slots of source and language, and the size on a log scale."""
    slots = [zlib.crc32(f"{name}={value}".encode()) % _METADATA_SLOTS for name, value in (("source", source), ("lang", lang))]
    return [*slots, np.log1p(max(size or 0, 0)) / 10]


def split_views(rows: np.ndarray) -> Views:
    """Both views of rows that hold the content view and then the metadata view, whose slots become indicators."""
    metadata = np.zeros((len(rows), _METADATA_SLOTS + 1))
    for slot in (-3, -2):
        metadata[np.arange(len(rows)), rows[:, slot].astype(int)] = 1
    metadata[:, -1] = rows[:, -1]
    return rows[:, :-3], metadata


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.clip(np.column_stack((z, np.ones(len(z)))) @ self.weights, -30, 30)

    def sums(self, x: np.ndarray, y: np.ndarray, weight: float = 1.0) -> list[np.ndarray]:
        """The rows' loss, its gradient and its Hessian."""
        z, margin = np.column_stack(((x - self.mean) / self.scale, np.ones(len(x)))), self.margin(x)
        p = 1 / (1 + np.exp(-margin))
        loss = np.logaddexp(0, np.where(y == 1, -margin, margin)).sum()
        return [np.array(weight * loss), weight * (z.T @ (p - y)), weight * ((z * (p * (1 - p))[:, None]).T @ z)]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, l2: float = 1.0, steps: int = 12) -> Logistic:
    """Newton's method; the L2 term keeps separable data finite."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    model = Logistic(mean, scale, np.zeros(x.shape[1] + 1))
    z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    weight = np.ones(len(x)) if weight is None else weight
    pull = np.full(z.shape[1], l2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-model.margin(x)))
        slope = z.T @ (weight * (p - y)) + pull * model.weights
        bend = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(pull)
        model.weights = model.weights - np.linalg.solve(bend, slope)
    return model


@dataclass
class QualityModel:
    views: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins = np.column_stack([m.margin(x) for m, x in zip(self.views, (content, metadata))])
        return tuple(1 / (1 + np.exp(-m)) for m in (self.combined.margin(margins), *margins.T))


@dataclass
class Exchange:
    """What one view passes to the other: rows with at least this sureness for a label, by its model."""

    view: int
    model: Logistic
    limits: list[float]


def sureness(model: Logistic, x: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """By row and label, the log odds in whole steps; ``draws`` (0 to 1) order rows of one step."""
    steps = _STEPS * model.margin(x)
    return np.floor(np.column_stack((-steps, steps))) + draws[:, None]


def passed_on(views: Views, draws: np.ndarray, past: list[Exchange]) -> list[np.ndarray]:
    """For each view, the labels that unlabelled rows have got from the other one, or -1."""
    given = [np.full(len(draws), -1) for _ in views]
    for x in past:
        other, sure = given[1 - x.view], sureness(x.model, views[x.view], draws) >= x.limits
        for label in (0, 1):
            other[(other < 0) & sure[:, label]] = label
    return given


def co_train(views: Views, labels: np.ndarray, elsewhere: Callable | None = None, rounds: int = 5, share: float = 0.05, sure: float = 0.95) -> QualityModel:
    """``labels``: 0, 1, or -1 for unlabelled rows. A quarter of the labelled rows calibrates, the rest trains.

    Each round, a view passes on up to ``share`` of the unlabelled rows per
    label, those of which it is at least ``sure``; they weigh half as much as
    labels. ``elsewhere`` takes a function of (views, draws) that returns
    a vector of sums, and adds it up over further unlabelled rows.
    """
    known, free = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    calibration, training = known[::4], np.setdiff1d(known, known[::4])
    if len(training) == 0 or len({*labels[training]}) < 2 or len({*labels[calibration]}) < 2:
        calibration = training = known
    taught, truth = [x[training] for x in views], labels[training]
    here, draws = tuple(x[free] for x in views), np.arange(len(free)) * 0.618034 % 1

    def total(sums: Callable[[Views, np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
        own = sums(here, draws)
        flat = np.concatenate([x.ravel() for x in own])
        if elsewhere:
            flat = flat + elsewhere(lambda v, d: np.concatenate([x.ravel() for x in sums(v, d)]))
        return [part.reshape(x.shape) for part, x in zip(np.split(flat, np.cumsum([x.size for x in own])[:-1]), own)]

    most = int(share * total(lambda _, d: [np.array(float(len(d)))])[0])
    models: list[Logistic | None] = [None, None]
    past: list[Exchange] = []

    def fit(view: int, most_steps: int = 25) -> Logistic:
        """Newton's method from the view's last weights; a step that makes things worse is halved."""
        model = _standardised(models[view], moments(taught[view]) + (total(lambda v, d: [moments(v[view][passed_on(v, d, past)[view] >= 0])])[0] if past else 0))
        step, least = np.zeros(len(model.weights)), np.inf
        for _ in range(most_steps):

            def sums(v: Views, d: np.ndarray) -> list[np.ndarray]:
                y = passed_on(v, d, past)[view]
                return model.sums(v[view][y >= 0], y[y >= 0], 0.5)

            more = total(sums) if past else [0.0] * 3
            loss, slope, bend = (a + b for a, b in zip(model.sums(taught[view], truth), more))
            loss = loss + model.weights @ model.weights / 2
            if loss > least + 1e-9 * abs(least):
                step = step / 2
                model = replace(model, weights=model.weights + step)
            else:
                least, step = loss, np.linalg.solve(bend + np.eye(len(slope)), slope + model.weights)
                model = replace(model, weights=model.weights - step)
            if np.abs(step).max() < 0.01:
                break
        return model

    lowest, levels = int(np.ceil(_STEPS * np.log(sure / (1 - sure)))), 30 * _STEPS + 1
    for turn in range(2 * rounds if most else 0):
        view = turn % 2
        model = models[view] = fit(view)

        def counts(v: Views, d: np.ndarray) -> list[np.ndarray]:
            found = sureness(model, v[view], d)[passed_on(v, d, past)[1 - view] < 0]
            return [np.bincount(x[x >= lowest].astype(int), minlength=levels).astype(float) for x in found.T]

        past = [*past, Exchange(view, model, [_limit(x, most, lowest) for x in total(counts)])]
    models = [fit(0), fit(1)]
    margins = np.column_stack([m.margin(x[calibration]) for m, x in zip(models, views)])
    return QualityModel(tuple(models), fit_logistic(margins, labels[calibration]))


def moments(x: np.ndarray) -> np.ndarray:
    """By feature, the number of rows, their sum and their sum of squares."""
    return np.vstack((np.full(x.shape[1], float(len(x))), x.sum(axis=0), (x * x).sum(axis=0)))


def _standardised(model: Logistic | None, sums: np.ndarray) -> Logistic:
    """The same model (or one without any weights) on features standardised by these moments."""
    mean = sums[1] / sums[0]
    scale = np.sqrt(np.maximum(sums[2] / sums[0] - mean**2, 0)) + 1e-6
    if model is None:
        return Logistic(mean, scale, np.zeros(len(mean) + 1))
    slopes = model.weights[:-1] / model.scale
    return Logistic(mean, scale, np.append(slopes * scale, model.weights[-1] + slopes @ (mean - model.mean)))


def _limit(counts: np.ndarray, most: int, lowest: int) -> float:
    """The sureness that ``most`` rows reach, given the rows by whole step; ``lowest`` if there are fewer."""
    above = np.cumsum(counts[::-1])[::-1]
    if above[0] <= most:
        return lowest
    step = int(np.flatnonzero(above > most)[-1])
    return step + 1 - (most - (above[step] - counts[step])) / counts[step]


def score_quality(documents: DataFrame, labels: DataFrame, most: int = 8000) -> DataFrame:
    """The quality of every document (``doc_id, text, lang, source, n_chars``), learned from ``labels`` (``doc_id, quality``).

    At most ``most`` documents, chosen by a hash of the id, are labelled
    training rows, and all unlabelled ones take part in the rounds;
    documents whose id has a CRC-32 remainder of 0 modulo 5 are held out of
    both. A document labelled more than once is good only if all labels say so.
    NULL texts are empty, NULL metadata a value of its own. With fewer than two
    labels to tell apart, every score is 0.5. Returns ``doc_id, held_out, score,
    predicted, content_score, metadata_score``.
    """
    columns = ["doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source", F.col("n_chars").cast("long").alias("n_chars")]
    rows = documents.select(*columns, F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"))

    def features(batches):
        for batch in slices(batches, "text"):
            known = zip(*(batch.column(c).to_pylist() for c in ("text", "source", "lang", "n_chars")))
            yield {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "view": [content_view(t) + metadata_view(*x) for t, *x in known]}

    def views(batch) -> Views:
        column = batch.column("view")
        return split_views(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))

    viewed = cut_lineage(map_batches(rows, features, "doc_id long, held_out boolean, view array<double>"))
    marked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    usable = viewed.where("not held_out and doc_id is not null").select("doc_id", "view")
    table = usable.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toArrow().sort_by("doc_id")
    quality = table["quality"].to_numpy()
    model = None
    if {0, 1} <= {*quality}:
        draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)).alias("draw")
        unlabelled = cut_lineage(usable.join(marked, "doc_id", "left_anti").select("view", draw))

        def elsewhere(sums: Callable[[Views, np.ndarray], np.ndarray]) -> np.ndarray | float:
            def run(batches):
                found = None
                for batch in batches:
                    part = sums(views(batch), batch.column("draw").to_numpy())
                    found = part if found is None else found + part
                if found is not None:
                    yield {"sums": [found.tobytes()]}

            return sum((np.frombuffer(r["sums"]) for r in map_batches(unlabelled, run, "sums binary").collect()), 0.0)

        model = co_train(split_views(np.array(table["view"].to_pylist())), quality, elsewhere)

    def score(batches):
        for batch in batches:
            parts = model.scores(*views(batch)) if model else [np.full(batch.num_rows, 0.5)] * 3
            found = dict(zip(("score", "content_score", "metadata_score"), parts))
            yield {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "predicted": (parts[0] >= 0.5).astype(int)} | found

    return map_batches(viewed, score, "doc_id long, held_out boolean, score double, predicted int, content_score double, metadata_score double")

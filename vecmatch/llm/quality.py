"""Quality classifier by co-training on two views of a document.

One classifier sees only the text (shares of character classes, repeats, word lengths), the
other only what is known about it (source, language, recorded length).  Both start from the
labelled documents.  In each round each of them labels the unlabelled documents that it is
surest of, and these join the other one's training rows.  In the end both are calibrated on
held-out labels, and a third, tiny model combines their log-odds into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.textbatch import text_slices
from vecmatch.llm.textstats import text_stats
from vecmatch.session import ship_package

#: At most about so many labelled and unlabelled documents are used for training.
TRAINING_ROWS = 6000
ROUNDS = 5
#: Pseudo-labels: so many documents per round and class, if at least so sure of them.
PER_ROUND, SURE = 100, 0.95
_BUCKETS = 64


def _text_view(part) -> np.ndarray:
    s, starts, ends, docs = text_stats(part)
    n, words = part.last - part.first, np.maximum(s.n_words, 1)
    shares = s.classes / np.maximum(s.classes.sum(axis=1), 1)[:, None]
    long = np.bincount(docs[ends - starts > 12], minlength=n) / words
    columns = [
        *np.log1p(100 * shares).T, np.log1p(s.n_words), np.log1p(s.word_chars / words), np.log1p(100 * s.n_repeat_words / words),
        np.log1p(s.n_dup_lines), np.log1p(100 * long), np.log1p(100 * s.classes[:, 6] / words), np.sqrt(s.n_repeat_words / words), s.n_words < 30,
    ]
    return np.column_stack(columns).astype(np.float64)


def _page_view(sources: list, langs: list, lengths: list) -> np.ndarray:
    out = np.zeros((len(sources), 2 * _BUCKETS + 1))
    for k, (source, lang, length) in enumerate(zip(sources, langs, lengths)):
        out[k, zlib.crc32(str(source).encode()) % _BUCKETS] = 1
        out[k, _BUCKETS + zlib.crc32(str(lang).encode()) % _BUCKETS] = 1
        out[k, -1] = np.log1p(max(0, length or 0)) / 10
    return out


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for part in text_slices(batch.column("text")):
        rows = [batch.column(c).slice(part.first, part.last - part.first).to_pylist() for c in ("source", "lang", "n_chars")]
        yield part.first, part.last, _text_view(part), _page_view(*rows)


@dataclass
class Logistic:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality."""
        return np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))]) @ self.weights


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
    """Ridge-penalised logistic regression by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weights, penalty = np.zeros(z.shape[1]), np.diag([ridge] * x.shape[1] + [1e-3])
    for _ in range(steps):
        p = _chance(z @ weights)
        slope = z.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + penalty, slope)
        if np.abs(slope).max() < 1e-6:
            break
    return Logistic(mean, scale, weights)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    text: Logistic
    page: Logistic
    calibrated: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        odds = [c.odds(v.odds(x)[:, None]) for v, c, x in zip((self.text, self.page), self.calibrated, (text, page))]
        return _chance(self.combined.odds(np.column_stack(odds))), _chance(odds[0]), _chance(odds[1])


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Train on labelled rows of both views and a pool of unlabelled ones; every fourth labelled row is held out."""
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[held])) < 2:
        held = np.zeros(len(labels), bool)
    known = [v[~held] for v in views]
    rows, targets = [[known[0]], [known[1]]], [[labels[~held]], [labels[~held]]]
    left = [np.ones(len(pool[0]), bool), np.ones(len(pool[0]), bool)]
    models = [fit_logistic(known[k], labels[~held]) for k in range(2)]
    for _ in range(rounds if len(pool[0]) else 0):
        for teacher, learner in ((0, 1), (1, 0)):
            chance = _chance(models[teacher].odds(pool[teacher]))
            for label, sureness in ((1, chance), (0, 1 - chance)):
                free = np.flatnonzero(left[learner] & (sureness >= SURE))
                chosen = free[np.argsort(-sureness[free], kind="stable")[:PER_ROUND]]
                left[learner][chosen] = False
                rows[learner].append(pool[learner][chosen])
                targets[learner].append(np.full(len(chosen), label))
        models = [fit_logistic(np.concatenate(rows[k]), np.concatenate(targets[k])) for k in range(2)]
    check = held if held.any() else ~held
    odds = [m.odds(v[check])[:, None] for m, v in zip(models, views)]
    calibrated = tuple(fit_logistic(o, labels[check]) for o in odds)
    both = np.column_stack([c.odds(o) for c, o in zip(calibrated, odds)])
    return QualityModel(*models, calibrated, fit_logistic(both, labels[check]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, text, page in _views(batch):
            lists = [pa.array(list(v), pa.list_(pa.float64())) for v in (text, page)]
            yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, last - first), *lists], ["quality", "text_view", "page_view"])


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and as many unlabelled documents.

    A hash of the text picks the rows, so copies are picked together.  None if fewer than
    two qualities are labelled.
    """
    ship_package(documents.sparkSession)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)").dropDuplicates(["doc_id"])
    sizes = {r["labelled"]: r["n"] for r in documents.select("doc_id").join(known, "doc_id", "left")
             .groupBy(F.col("quality").isNotNull().alias("labelled")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = lambda labelled: min(1.0, TRAINING_ROWS / max(1, sizes.get(labelled, 0)))
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    some = documents.select("doc_id", "text", "source", "lang", "n_chars").filter(order < max(share(True), share(False)) * 1_000_003)
    chosen = F.when(F.col("quality").isNotNull(), order < share(True) * 1_000_003).otherwise(order < share(False) * 1_000_003)
    drawn = some.join(known, "doc_id", "left").filter(chosen).select("quality", "text", "source", "lang", "n_chars")
    schema = "quality int, text_view array<double>, page_view array<double>"
    rows = drawn.mapInArrow(_features, schema).limit(4 * TRAINING_ROWS).toArrow()
    quality = np.array([-1 if q is None else q for q in rows["quality"].to_pylist()])
    if len(set(quality[quality >= 0])) < 2:
        return None
    text, page = (np.array(rows[c].to_pylist()) for c in ("text_view", "page_view"))
    order = np.lexsort((quality, page[:, -1], *text.T))
    order = np.random.default_rng(0).permutation(order)
    quality, text, page = quality[order], text[order], page[order]
    given = quality >= 0
    return co_train((text[given], page[given]), quality[given], (text[~given], page[~given]))


def _scorer(model: QualityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, page in _views(batch):
                found = model.scores(text, page) if model else [np.full(last - first, 0.5)] * 3
                rows = batch.slice(first, last - first).select(["doc_id"])
                for name, values in zip(("score", "text_score", "page_score"), found):
                    rows = rows.append_column(name, pa.array(values))
                yield rows

    return run


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, the combined ``score`` (0 to 1, higher is better), the score of either view, and ``kept``.

    Nulls are values of their own in every column; a null text counts as an empty one.
    Documents with a score of one half or more are kept, all of them without a model.
    """
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text", "source", "lang", "n_chars")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(_scorer(model), f"doc_id {kind}, score double, text_score double, page_score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)

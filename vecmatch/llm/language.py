"""Language identification with a byte convolutional network.

The network reads windows of ``WINDOW`` bytes.  It is trained in NumPy on windows drawn
from labelled texts; a text is then cut into consecutive windows from its first byte to
its last, and the windows' log-probabilities, weighted by length, decide its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.textbatch import output_schema, text_slices
from vecmatch.llm.textcnn import TextCnn, calibrate, softmax, train
from vecmatch.session import ship_package

WINDOW = 128
UNKNOWN = "und"
#: Training reads at most about this many texts of each language and of all together, and windows of each text.
TEXTS_PER_LANGUAGE = 1500
TRAINING_TEXTS = 300_000
WINDOWS_PER_TEXT = 2
_CHUNK = 512


@dataclass
class LanguageModel:
    languages: list[str]
    net: TextCnn | None


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start within the owner and length of the windows that cover texts of these byte sizes."""
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    return owner, start, np.minimum(WINDOW, sizes[owner] - start)


def _codes(data: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Windows as rows of byte values; bytes beyond a text's end are spaces."""
    steps = np.arange(WINDOW)
    codes = data[np.minimum(at[:, None] + steps, len(data) - 1)]
    codes[steps >= length[:, None]] = 0x20
    return codes


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            owner, start, length = _windows(np.diff(part.bounds))
            if not len(owner):
                continue
            size = np.bincount(owner, minlength=part.last - part.first)
            rank = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            stride = np.maximum(1, size[owner] // WINDOWS_PER_TEXT)
            picked = np.flatnonzero((rank % stride == 0) & (rank // stride < WINDOWS_PER_TEXT))
            codes = _codes(part.data, part.bounds[owner[picked]] + start[picked], length[picked])
            langs = batch.column("lang").take(pa.array(part.first + owner[picked]))
            yield pa.RecordBatch.from_arrays([langs, pa.array([c.tobytes() for c in codes], pa.binary())], ["lang", "codes"])


def learn_languages(labelled: DataFrame, epochs: int = 6) -> LanguageModel:
    """Train on the rows of ``labelled`` (``text``, ``lang``) that have both values.

    Every label is a language of the model.  A hash of the text picks about
    ``TEXTS_PER_LANGUAGE`` texts of each, fewer if there are very many languages, so repeated
    rows are picked together or not at all; only windows of these reach the driver.
    Without labelled rows the model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter("text is not null and lang is not null and lang <> ''").select("text", "lang")
    counts = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in counts)
    if len(languages) < 2:
        return LanguageModel(languages, None)
    texts = min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS / len(languages))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, texts / r["count"]))])
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    got = drawn.mapInArrow(_samples, "lang string, codes binary").distinct().toArrow().sort_by([("codes", "ascending"), ("lang", "ascending")])
    codes = np.frombuffer(b"".join(got["codes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(np.array(languages), np.array(got["lang"].to_pylist()))
    held = np.arange(len(codes)) % 10 == 0
    net = train(codes[~held], labels[~held], len(languages), 256, epochs=epochs)
    calibrate(net, codes[held], labels[held])
    return LanguageModel(languages, net)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _judge(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    """Language and score of every text."""
    best, score = np.zeros(len(texts), np.int64), np.ones(len(texts))
    if model.net is not None:
        for part in text_slices(texts):
            sizes = np.diff(part.bounds)
            owner, start, length = _windows(sizes)
            total = np.zeros((len(sizes), len(model.languages)))
            for at in range(0, len(owner), _CHUNK):
                own = owner[at : at + _CHUNK]
                codes = _codes(part.data, part.bounds[own] + start[at : at + _CHUNK], length[at : at + _CHUNK])
                logs = np.log(model.net.probabilities(codes) + 1e-6)
                np.add.at(total, own, logs * length[at : at + _CHUNK, None])
            chance = softmax(total / np.maximum(sizes, 1)[:, None])
            best[part.first : part.last] = chance.argmax(axis=1)
            score[part.first : part.last] = chance.max(axis=1)
    known = np.array([_has_letter(t.as_py()) for t in texts], bool) & bool(model.languages)
    names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    return pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))


def _predictor(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _judge(batch.column("text"), model)
            yield batch.drop_columns(["text"]).append_column("lang_pred", names).append_column("score", scores)

    return run


def predict_languages(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``lang_pred`` and ``score`` (0 to 1) for every row, from the whole ``text`` alone.

    A null, empty or blank text, and one without any letter, is ``und`` with score 0; so is
    every text if the model knows no language.  A model of one language gives it with score 1.
    """
    rows = documents.select(*keep, "text")
    return rows.mapInArrow(_predictor(model), output_schema(rows, "text", "lang_pred string, score double"))


def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without those whose language is ``und``; all columns stay as they are."""
    ship_package(documents.sparkSession)

    def known(texts: pa.Array) -> pa.Array:
        return pc.not_equal(_judge(texts, model)[0], UNKNOWN)

    return documents.filter(F.arrow_udf(known, "boolean")("text"))

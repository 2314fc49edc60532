"""Quality rules: plain limits, and the distance of a text's histograms from its language's.

For every language of the corpus the reference is how often each character class and each
of its most common short words occurs in all of its texts.  A text is compared with these by
the Jensen-Shannon distance, and fails if it is far from every language.  Short texts have
noisy histograms, so each comparison starts at a minimum length.  The same holds for
languages: one with few words in all has no reference, and its texts are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.llm.textbatch import TextSlice, output_schema, text_slices
from vecmatch.llm.textstats import CLASSES, lower_words, text_stats
from vecmatch.session import materialize, ship_package

#: A common word has at most so many characters; so many of each language are compared.
COMMON_CHARS = 5
COMMON_WORDS = 40
#: Least words of a language's texts together for it to have a reference.
LEAST_LANGUAGE_WORDS = 1000
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Least characters and words for the two comparisons, and the largest distances that pass.
LEAST_CHARS, CLASS_LIMIT = 200, 0.27
LEAST_COMPARED_WORDS, WORD_LIMIT = 100, 0.335


@dataclass
class References:
    """Shares of character classes by language, and of common words (last column: all other words)."""

    languages: list[str]
    classes: np.ndarray
    words: list[np.ndarray]
    shares: list[np.ndarray]


def _short(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words are short enough to be common ones."""
    characters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    return characters[ends] - characters[starts] <= COMMON_CHARS


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: character classes (kind 0), words in all (1) and short words (2), summed over each batch."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        names = sorted(set(langs))
        number = np.array([names.index(x) for x in langs], np.int64)
        classes, words, short = np.zeros((len(names), len(CLASSES)), np.int64), np.zeros(len(names), np.int64), []
        for part in text_slices(batch.column("text")):
            stats, starts, ends, docs = text_stats(part)
            own = number[part.first : part.last]
            np.add.at(classes, own, stats.classes)
            np.add.at(words, own, stats.n_words)
            few = _short(part, starts, ends)
            short.append(np.stack([own[docs[few]].astype(np.uint64), lower_words(part, starts[few], ends[few])], axis=1))
        keys = np.concatenate(short) if short else np.zeros((0, 2), np.uint64)
        rows = [(names[k], 0, c, int(classes[k, c])) for k in range(len(names)) for c in range(len(CLASSES))]
        rows += [(names[k], 1, 0, int(words[k])) for k in range(len(names))]
        for k in range(len(names)):
            found, n = np.unique(keys[keys[:, 0] == k, 1].view(np.int64), return_counts=True)
            rows += [(names[k], 2, w, c) for w, c in zip(found.tolist(), n.tolist())]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
            ["lang", "kind", "item", "n"],
        )


def language_references(documents: DataFrame) -> References:
    """References of the corpus' languages (``lang``; texts without one form a language of their own)."""
    ship_package(documents.sparkSession)
    rows = documents.select("text", F.coalesce("lang", F.lit("")).alias("lang"))
    counts = materialize(
        rows.mapInArrow(_counts, "lang string, kind int, item long, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    total = {r["lang"]: r["n"] for r in counts.filter(f"kind = 1 and n >= {LEAST_LANGUAGE_WORDS}").orderBy("lang").collect()}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "item"))
    top = counts.filter("kind = 2").withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).drop("rank")
    wanted = F.col("lang").isin(list(total))
    classes = {lang: np.zeros(len(CLASSES)) for lang in total}
    for r in counts.filter("kind = 0").filter(wanted).collect():
        classes[r["lang"]][r["item"]] = r["n"]
    words: dict[str, list[tuple[int, int]]] = {lang: [] for lang in total}
    for r in top.filter(wanted).collect():
        words[r["lang"]].append((r["item"], r["n"]))
    names, shares = [], []
    for lang, found in words.items():
        found.sort()
        names.append(np.array([w for w, _ in found], np.int64).view(np.uint64))
        n = np.array([n for _, n in found] + [0], float)
        n[-1] = total[lang] - n.sum()
        shares.append(n / total[lang])
    order = [np.argsort(w) for w in names]
    return References(
        list(total),
        np.array([c / c.sum() for c in classes.values()]).reshape(-1, len(CLASSES)),
        [w[o] for w, o in zip(names, order)],
        [np.append(s[:-1][o], s[-1]) for s, o in zip(shares, order)],
    )


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between the rows of ``p`` and the distribution ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.maximum(0, (left + right) / 2))


def _judge(references: References):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            compared = pc.is_in(batch.column("_language"), pa.array(references.languages, pa.string())).to_numpy(zero_copy_only=False)
            batch = batch.drop_columns(["_language"])
            for part in text_slices(batch.column("text")):
                stats, starts, ends, docs = text_stats(part)
                n = part.last - part.first
                chars = stats.classes.sum(axis=1)
                by_class, by_word = np.full(n, 1.0 if len(references.words) else 0.0), np.full(n, 1.0 if len(references.words) else 0.0)
                few = _short(part, starts, ends)
                names, owners = lower_words(part, starts[few], ends[few]), docs[few]
                for classes, words, shares in zip(references.classes, references.words, references.shares):
                    by_class = np.minimum(by_class, distance(stats.classes / np.maximum(chars, 1)[:, None], classes))
                    counts = np.zeros((n, len(words) + 1))
                    if len(words):
                        at = np.minimum(np.searchsorted(words, names), len(words) - 1)
                        hit = words[at] == names
                        np.add.at(counts, (owners[hit], at[hit]), 1)
                    counts[:, -1] = stats.n_words - counts.sum(axis=1)
                    by_word = np.minimum(by_word, distance(counts / np.maximum(stats.n_words, 1)[:, None], shares))
                failed = (stats.n_words < LEAST_WORDS) | (100 * stats.n_repeat_words > MOST_REPEATED * stats.n_words)
                far = (chars >= LEAST_CHARS) & (by_class > CLASS_LIMIT) | (stats.n_words >= LEAST_COMPARED_WORDS) & (by_word > WORD_LIMIT)
                far &= compared[part.first : part.last]
                out = {
                    "n_words": stats.n_words, "word_chars": stats.word_chars, "n_symbols": stats.n_symbols,
                    "n_dup_lines": stats.n_dup_lines, "n_repeat_words": stats.n_repeat_words,
                    "base_failed": failed, "kept": ~failed & ~far, "class_distance": by_class, "word_distance": by_word,
                }
                rows = batch.slice(part.first, n).drop_columns(["text"])
                for name, values in out.items():
                    rows = rows.append_column(name, pa.array(values))
                yield rows

    return run


def judge_quality(documents: DataFrame, references: References, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus the counts, the two distances and the verdict for every whole ``text``.

    Null, empty and blank texts have no words and fail.  Each row is judged on its own.  A text
    whose ``lang`` has no reference passes unless a plain limit fails it.
    """
    rows = documents.select(*keep, "text")
    judged = documents.select(*keep, "text", F.coalesce("lang", F.lit("")).alias("_language"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return judged.mapInArrow(_judge(references), output_schema(rows, "text", f"{counts}, base_failed boolean, kept boolean, class_distance double, word_distance double"))

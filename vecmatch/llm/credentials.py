"""Secrets in texts: fixed patterns, and a character network for what they miss.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Every other long run of token characters is a candidate.  A character convolutional
network reads all of it, in windows with the candidate's surroundings, and gives the chance
that it is a secret.  It learns from labelled findings of the corpus and from made-up keys
and harmless names put in their place, is calibrated on held-out ones, and reports
candidates above the highest threshold that still recalls ``RECALL`` of the held-out secrets.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.textbatch import byte_table, output_schema, spans, text_slices
from vecmatch.llm.textcnn import TextCnn, calibrate, train
from vecmatch.session import materialize, ship_package

KINDS = ("assign", "access", "hex", "model")
CANDIDATE = 12  # bytes of the shortest candidate
BEFORE, INSIDE, AFTER = 24, 32, 8
STEP = INSIDE // 2  # between the windows of a long candidate
RECALL = 0.98
#: At most so many secrets, and as many other candidates, are used for training.
TRAINING_FINDINGS = 2000
#: So many made-up keys, and as many harmless names, are added to them.
MADE_UP_FINDINGS = 3000
_KEYS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN_BYTES = byte_table(included=tuple(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def pattern_findings(text: str, long_run: bool = True) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that patterns find; ``long_run``: whether the text has a candidate at all."""
    found, lower = [], text.lower()
    if any(k in lower for k in _KEYS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_run:
        if "AKIA" in text:
            found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _windows(data: np.ndarray, low: int, high: int, start: int, end: int) -> list[bytes]:
    """Parts that cover a candidate, each between the candidate's surroundings and padded with spaces."""
    before = data[max(low, start - BEFORE) : start].tobytes().rjust(BEFORE)
    after = data[end : min(high, end + AFTER)].tobytes().ljust(AFTER)
    inside = data[start:end].tobytes()
    firsts = [*range(0, len(inside) - INSIDE, STEP), max(0, len(inside) - INSIDE)]
    return [before + inside[k : k + INSIDE].ljust(INSIDE) + after for k in firsts]


def _scanned(column) -> Iterator[tuple[int, list[tuple[str, int, int]], list[tuple[int, int, list[bytes]]]]]:
    """Of every text: its number, pattern findings, and the spans (code points) and windows of the candidates they leave out."""
    for part, d, found, candidates in _with_candidates(column):
        low, high = int(part.bounds[d]), int(part.bounds[d + 1])
        covered = _coverage(found)
        yield part.first + d, found, [(p, p + e - s, _windows(part.data, low, high, s, e)) for p, s, e in candidates if not covered(p, p + e - s)]


def _with_candidates(column) -> Iterator[tuple]:
    """Of every text: its slice and place there, pattern findings, and candidates (first code point, first and last byte)."""
    for part in text_slices(column):
        starts, ends, docs = spans(part, _TOKEN_BYTES)
        long = np.flatnonzero(ends - starts >= CANDIDATE)
        cuts = np.searchsorted(docs[long], np.arange(part.last - part.first + 1))
        for d in range(part.last - part.first):
            low, high = int(part.bounds[d]), int(part.bounds[d + 1])
            own = long[cuts[d] : cuts[d + 1]]
            raw = part.data[low:high].tobytes()
            found = pattern_findings(raw.decode("utf-8"), len(own) > 0)
            candidates, at, point = [], low, 0
            for s, e in zip(starts[own].tolist(), ends[own].tolist()):
                point += len(raw[at - low : s - low].decode("utf-8"))
                candidates.append((point, s, e))
                at, point = e, point + e - s
            yield part, d, found, candidates


def _coverage(found: list[tuple[str, int, int]]):
    """A function that tells whether any finding overlaps a span."""
    ordered = sorted((s, e) for _, s, e in found)
    starts = [s for s, _ in ordered]
    reach = np.maximum.accumulate([e for _, e in ordered]).tolist() if ordered else []

    def covered(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return earlier > 0 and reach[earlier - 1] > start

    return covered


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of a partition's candidates; of each label the ones with the smallest hashes, as many as training uses."""
    kept: list[dict[bytes, int]] = [{}, {}]
    for batch in batches:
        for part, d, found, candidates in _with_candidates(batch.column("text")):
            covered = _coverage(found)
            for point, s, e in candidates:
                label = covered(point, point + e - s)
                for window in _windows(part.data, int(part.bounds[d]), int(part.bounds[d + 1]), s, e):
                    kept[label][window] = _order(window)
                if len(kept[label]) > 4 * TRAINING_FINDINGS:
                    kept[label] = _first(kept[label])
    for label, windows in enumerate(kept):
        first = _first(windows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(first), pa.binary()), pa.array(list(first.values()), pa.int64()), pa.array([label] * len(first), pa.int32())],
            ["window", "h", "secret"],
        )


def _first(windows: dict[bytes, int]) -> dict[bytes, int]:
    return dict(sorted(windows.items(), key=lambda x: (x[1], x[0]))[:TRAINING_FINDINGS])


def _order(window: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(window, digest_size=7).digest(), "little")


def findings_from_patterns(documents: DataFrame) -> DataFrame:
    """Labelled findings (``window``, ``secret`` 1 or 0) of a corpus: candidates that patterns confirm, and others."""
    ship_package(documents.sparkSession)
    drawn = materialize(documents.select("text").mapInArrow(_labelled, "window binary, h long, secret int").distinct(), "labelled-findings")
    of = lambda label: drawn.filter(F.col("secret") == label).orderBy("h", "window").limit(TRAINING_FINDINGS)
    return of(1).unionByName(of(0)).select("window", "secret")


#: What the random part of a key is written in.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + "+/",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
)


def _made_up_key(rng: np.random.Generator) -> str:
    """A key of no real service: up to two short prefixes and 16 to 64 random characters."""
    pick = lambda letters, n: "".join(rng.choice(list(letters), n))
    prefix = "".join(pick(string.ascii_lowercase, rng.integers(2, 6)) + str(rng.choice(["_", "-"])) for _ in range(rng.integers(0, 3)))
    return prefix + pick(_KEY_ALPHABETS[rng.integers(len(_KEY_ALPHABETS))], rng.integers(16, 65))


#: Words that names in programs and paths are made of, beside those of the corpus.
_NAME_WORDS = (
    "config data file test build value name list type error image cache group model view script style query event string number object "
    "buffer thread session message request response service client handler manager factory controller version default package module "
    "function register total length width height first last next update delete create insert select order customer product payment "
    "address country window button download upload library archive documents pictures local share public private static assets vendor"
).split()


def _harmless_name(rng: np.random.Generator, words: list[str]) -> str:
    """What looks like a key but is none: names and paths of several words, numbers, dates, record ids and rulers."""
    some = [str(w) for w in rng.choice(words, rng.integers(2, 7))]
    number = str(rng.integers(10 ** rng.integers(1, 18)))
    digits = "".join(rng.choice(list("0123456789abcdef"), 32))
    forms = (
        lambda: "_".join(some),
        lambda: "-".join(some + [number[:6]]),
        lambda: "/".join(some),
        lambda: "/" + "/".join(some) + "/" + number[:4],
        lambda: "".join(w.capitalize() for w in some),
        lambda: some[0] + "".join(w.capitalize() for w in some[1:]) + number[:2],
        lambda: "_".join(some).upper(),
        lambda: "".join(some),
        lambda: number.zfill(16),
        lambda: f"20{number[:2]:0>2}-0{number[0]}-1{number[-1]}_{some[0]}_{number[:4]}",
        lambda: "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:])),
        lambda: str(rng.choice(list("=-_+/"))) * int(rng.integers(12, 80)),
    )
    return forms[rng.integers(len(forms))]()


def _made_up_findings(surroundings: list[bytes], count: int) -> tuple[list[bytes], list[int]]:
    """Windows and labels of ``count`` made-up keys and as many harmless names, between surroundings from the corpus."""
    rng = np.random.default_rng(5)
    words = sorted({w.lower() for s in surroundings for w in re.findall(r"[A-Za-z]{2,10}", s.decode("ascii", "ignore"))})
    words += _NAME_WORDS * max(1, len(words) // len(_NAME_WORDS))  # half of all words
    windows, labels = [], []
    for k in range(2 * count):
        around = surroundings[rng.integers(len(surroundings))]
        text = (_harmless_name(rng, words) if k % 2 else _made_up_key(rng)).encode().ljust(CANDIDATE, b"0")
        data = np.frombuffer(around[:BEFORE] + text + around[BEFORE + INSIDE :], np.uint8)
        parts = _windows(data, 0, len(data), BEFORE, BEFORE + len(text))
        windows.append(parts[rng.integers(len(parts))])
        labels.append(1 - k % 2)
    return windows, labels


def _codes(windows: list[bytes]) -> np.ndarray:
    """Codes of windows, one row each; a candidate's own bytes differ from those around it."""
    codes = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1).astype(np.int16)
    codes[:, BEFORE : BEFORE + INSIDE] += 256
    return codes


@dataclass
class SecretModel:
    net: TextCnn
    threshold: float

    def accepts(self, windows: list[bytes]) -> np.ndarray:
        return self.net.probabilities(_codes(windows))[:, 1] >= self.threshold


def learn_secrets(findings: DataFrame, recall: float = RECALL) -> SecretModel | None:
    """Train on labelled findings and on made-up ones between the same surroundings; None if there are no findings.

    Half of the windows are also learned with blank surroundings, so that a secret is known
    by itself as well as by the words before it.
    """
    rows = findings.orderBy("window", "secret").limit(2 * TRAINING_FINDINGS).collect()
    if not rows:
        return None
    windows = [bytes(r["window"]) for r in rows]
    more, made_up = _made_up_findings(windows, MADE_UP_FINDINGS)
    codes, labels = _codes(windows + more), np.array([r["secret"] for r in rows] + made_up, np.int64)
    order = np.random.default_rng(0).permutation(len(codes))
    codes, labels = codes[order], labels[order]
    held = np.arange(len(codes)) % 4 == 0
    alone = codes[~held][::2].copy()
    alone[:, :BEFORE] = alone[:, BEFORE + INSIDE :] = 0x20
    net = train(np.concatenate([codes[~held], alone]), np.concatenate([labels[~held], labels[~held][::2]]), 2, 512, per_width=16, epochs=8)
    calibrate(net, codes[held], labels[held])
    secrets = np.sort(net.probabilities(codes[held & (labels == 1)])[:, 1])
    return SecretModel(net, float(secrets[int((1 - recall) * len(secrets))]))


def _add_accepted(model: SecretModel, asked: list[tuple[int, int, int, bytes]], every: list[list[tuple[str, int, int]]]) -> None:
    """Report each asked candidate with an accepted window, once."""
    accepted = model.accepts([w for *_, w in asked])
    for row, start, end in dict.fromkeys(asked[k][:3] for k in np.flatnonzero(accepted)):
        if every[row][-1:] != [("model", start, end)]:
            every[row].append(("model", start, end))


def _finder(model: SecretModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, asked = [], []
            for row, found, candidates in _scanned(batch.column("text")):
                every.append(found)
                for start, end, windows in candidates if model else ():
                    for window in windows:
                        asked.append((row, start, end, window))
                        if len(asked) == 4096:
                            _add_accepted(model, asked, every)
                            asked = []
            if asked:
                _add_accepted(model, asked, every)
            lists = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(f, key=lambda x: (x[1], KINDS.index(x[0])))] for f in every]
            yield batch.drop_columns(["text"]).append_column("findings", pa.array(lists, _ARROW))

    return run


def find_secrets(documents: DataFrame, model: SecretModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``findings`` of every whole ``text``: kind, start and end (code points, end exclusive), by start.

    Null and empty texts have no findings.  Rows are scanned one by one, so repeated rows
    and ids do not matter.  Without a model only the patterns' findings are returned.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(*keep, "text")
    return rows.mapInArrow(_finder(model), output_schema(rows, "text", f"findings {_FINDINGS}"))

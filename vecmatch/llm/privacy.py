"""Personal data: patterns for the data itself, and corpus statistics for the terms that give it away.

Protected entities are the e-mail and IP addresses, card and phone numbers that patterns
find.  A term that stands near an entity reveals it if seeing the term makes the entity
likely.  With PMI(term; entity) for how much the term says about the entity, and the
entity's information content IC = -log p(entity) for all there is to say, a term discloses
too much when

    PMI(term; entity) >= disclosure * IC(entity)

which is p(entity | term) >= p(entity) ** (1 - disclosure).  Probabilities are shares of
all documents.  A pair counts only if it was seen in ``SUPPORT`` different surroundings, so
copies of one text reveal nothing.  Disclosing terms are removed, or generalised to their
shape if they hold digits, wherever they stand.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.wordcolumns import LOWER, UPPER, WORD, ascii_words
from vecmatch.session import materialize, ship_package

DISCLOSURE = 0.9
SUPPORT = 5
NEAR = 5  # words on either side of an entity
KINDS = ("email", "ip", "card", "phone")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT, _WORD, _LOWER = re.compile("[0-9]"), re.compile(WORD), str.maketrans(UPPER, LOWER)
_FINDINGS = "array<struct<kind: string, start: int, end: int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from each @ to both sides."""
    free = 0  # where the next address may start
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if domain and start < at:
            yield start, domain.end()
        free = domain.end() if domain and start < at else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four parts of a dotted number in turn, if none is above 255."""
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in four):
                yield start, end
            start = end + 1


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data that patterns find, by kind and then start; time grows with the text's length."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        if "." in text:
            found += [("ip", *span) for span in _addresses(text)]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _near_entities(text: str) -> Iterator[tuple[str, str, str]]:
    """Once per entity and term near it: both, and the surroundings; and once per entity alone, with an empty term."""
    found = personal_data(text)
    words = [m.span() for m in _WORD.finditer(text)] if found else []
    seen = set()
    for kind, start, end in found:
        before, after = bisect_right(words, start, key=lambda w: w[1]), bisect_left(words, end, key=lambda w: w[0])
        near = [[text[a:b].translate(_LOWER) for a, b in side] for side in (words[max(0, before - NEAR) : before], words[after : after + NEAR])]
        entity, place = f"{kind}:{text[start:end].translate(_LOWER)}", " ".join(near[0] + ["|"] + near[1])
        for term in {"", *near[0], *near[1]}:
            if (entity, term) not in seen:
                seen.add((entity, term))
                yield entity, term, place if term else ""


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``_near_entities`` finds, with 1 for a term's first entity in its text."""
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            terms = set()
            for entity, term, place in _near_entities(text.as_py() or ""):
                rows.append((entity, term, place, int(term not in terms)))
                terms.add(term)
        columns = [pa.array([r[k] for r in rows], pa.string() if k < 3 else pa.int64()) for k in range(4)]
        yield pa.RecordBatch.from_arrays(columns, ["entity", "term", "place", "first"])


def disclosing_terms(documents: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """Terms that reveal a protected entity, with the rows they stand in: ``doc_id`` and ``term``."""
    ship_package(documents.sparkSession)
    texts = documents.select("text")
    near = texts.mapInArrow(_neighbours, "entity string, term string, place string, first long")
    places = materialize(
        near.groupBy("entity", "term", F.xxhash64("place").alias("place")).agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("first")),
        "entity-surroundings",
    )
    total = max(1, texts.count())
    near = places.filter("term <> ''").groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("places"))
    pairs = near.filter(F.col("places") >= support)
    least = places.filter("term = ''").select("entity", F.pow(F.col("n") / total, F.lit(1 - disclosure)).alias("least"))
    # A term occurs at least in the texts where it stands near some entity; many terms fail by that count alone.
    near_uses = places.groupBy("term").agg(F.sum("first").alias("near_uses"))
    pairs = materialize(
        pairs.join(least, "entity").join(near_uses, "term").filter(F.col("both") / F.greatest("both", "near_uses") >= F.col("least")),
        "near-entities",
    )
    if pairs.isEmpty():
        return documents.select("doc_id", F.lit("").alias("term")).limit(0)
    # How often the candidate terms occur in the whole corpus.
    words = documents.select("doc_id", F.explode_outer(F.array_distinct(ascii_words("text"))).alias("term"))
    uses = materialize(words.join(pairs.select("term").distinct(), "term", "left_semi"), "term-uses")
    of_term = uses.groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    telling = pairs.join(of_term, "term").filter(F.col("both") / F.greatest("both", "uses") >= F.col("least")).select("term").distinct()
    return uses.join(telling, "term", "left_semi")


def _findings(text: str, terms: list[str] | None) -> list[tuple[str, int, int]]:
    """Personal data, then the given terms where they stand outside of it."""
    found = personal_data(text)
    if not terms:
        return found
    known, taken = set(terms), sorted((s, e) for _, s, e in found)
    ends = list(accumulate((e for _, e in taken), max))
    for m in _WORD.finditer(text):
        if m[0].translate(_LOWER) in known:
            before = bisect_left(taken, (m.end(),))  # spans that start before the term ends
            if not before or ends[before - 1] <= m.start():
                found.append(("term", *m.span()))
    return found


def _with_terms(documents: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Each row as ``row``, with its ``text`` and the disclosing ``terms`` that stand in it."""
    ship_package(documents.sparkSession)
    terms = disclosing_terms(documents, disclosure, support).groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    return documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text").join(materialize(terms, "disclosing-terms"), "doc_id", "left")


def _find(texts: pa.Array, terms: pa.Array) -> pa.Array:
    every = [_findings(t.as_py() or "", w.as_py()) for t, w in zip(texts, terms)]
    return pa.array([[dict(zip(("kind", "start", "end"), f)) for f in found] for found in every], _ARROW)


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """All columns of ``documents`` plus ``findings``: kind, start and end (code points, end exclusive).

    Findings are ordered by kind (e-mail, IP, card, phone, then disclosing terms) and start.
    A null or empty text has none.  Rows that repeat a doc_id share their terms; rows
    without one are searched for patterns only.  An input column called ``findings`` is replaced.
    """
    rows = _with_terms(documents.drop("findings"), disclosure, support)
    return rows.select("row", F.arrow_udf(_find, _FINDINGS)("text", "terms").alias("findings")).select("row.*", "findings")


def _masked(text: str, terms: list[str] | None) -> str:
    out, at = [], 0
    for kind, start, end in sorted(_findings(text, terms), key=lambda f: (f[1], -f[2])):
        if start >= at:
            value = text[start:end]
            shape = _DIGIT.sub("#", value) if kind == "term" else f"[{kind}]"
            out += [text[at:start], shape if shape != value else ""]
        at = max(at, end)
    return "".join(out) + text[at:]


def _mask(texts: pa.Array, terms: pa.Array) -> pa.Array:
    return pa.array([_masked(t.as_py(), w.as_py()) if t.is_valid else None for t, w in zip(texts, terms)], pa.string())


def sanitise(documents: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``documents`` with personal data replaced by its kind, and disclosing terms generalised or removed.

    Only ``text`` changes; all other columns, whatever their names, stay as they are.
    """
    rows = _with_terms(documents, disclosure, support)
    return rows.select("row", F.arrow_udf(_mask, "string")("text", "terms").alias("clean")).select(F.col("row").withField("text", F.col("clean")).alias("row")).select("row.*")

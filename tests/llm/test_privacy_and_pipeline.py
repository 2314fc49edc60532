"""Personal data against the patterns themselves, on very long runs too, and the whole pipeline on odd rows."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from vecmatch.llm import privacy

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_equal_their_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choice("a@@..19  -é") for _ in range(rng.randrange(24)))
        expected = [("email", *m.span()) for m in EMAIL.finditer(text)]
        expected += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [f for f in privacy.personal_data(text) if f[0] in ("email", "ip")] == expected


def test_long_runs_take_little_time():
    started = time.process_time()
    for text in ("a" * 10**6 + "@", "1" * 10**6 + ".", "@a" * 10**5, "1." * 10**5, "+1" + "(" * 10**6):
        privacy.personal_data(text)
    assert privacy.personal_data("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert time.process_time() - started < 20


def test_pipeline_on_odd_rows(spark, tmp_path):
    """All five stages, on made-up rows with nulls, blanks, copies, a benchmark passage and personal data."""
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))
    passage, text = say(12), say(40)
    texts = [None, "", " \n", "12 34", text, text.replace(" ", "  "), f"{say(9)} {passage} {say(9)}", f"{say(30)} me@x.example.com", "word", say(9000)]
    rows = [(k if k != 8 else None, t, None if k % 4 == 0 else "en" if k % 2 else "de", None, len(t or ""), "own") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, terms string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        clean = stage(spark, clean, str(tmp_path))
        assert clean.columns == documents.columns
    kept = {r.doc_id: r for r in clean.collect()}
    assert set(kept) == {4, 7, 9, None} and kept[4].text == text and kept[4].terms == "own"
    assert kept[7].text.endswith(" [email]") and kept[7].n_chars == len(kept[7].text)
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(tokens) == set(kept) and all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in tokens.values())
    assert clean.filter(F.col("doc_id").isNull()).first().text == "word"

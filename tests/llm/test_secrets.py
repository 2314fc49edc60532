"""Secrets: patterns against brute force, and the network on key formats that it has not learned."""

import random
import re
import string

import pytest

from vecmatch.llm import credentials

ALNUM = string.ascii_letters + string.digits
# Key formats made up after those of well-known services; the keys are random and open nothing.
FORMATS = {
    "code host": lambda pick: "ghp_" + pick(ALNUM, 36),
    "payments": lambda pick: "sk_live_" + pick(ALNUM, 24),
    "maps": lambda pick: "AIza" + pick(ALNUM + "_-", 35),
    "packages": lambda pick: "npm_" + pick(ALNUM, 36),
    "cloud": lambda pick: pick(ALNUM + "/+", 40),
}
HARMLESS = (
    "src/main/resources/templates/index", "internationalization", "user_account_settings_page", "2024-01-31_report_final",
    "1234567890123456", "--------------------", "getElementsByClassName", "MAX_CONNECTION_RETRY_COUNT", "continuous-integration-server",
    "/usr/bin/env/python3", "thequickbrownfoxjumps", "Donaudampfschifffahrtsgesellschaft", "org/apache/commons/lang3/StringUtils", "3f2504e0-4f89-11d3-9a0c-0305e82c3301",
    "is_authenticated_or_read_only", "ABSTRACT_SINGLETON_PROXY_BEAN", "+49-170-5550-1234", "well-known-side-effects", "IMG_20230817_142233",
)


@pytest.fixture(scope="module")
def model(spark):
    """Learned from invented prose with a few assigned secrets and many long harmless names."""
    rng = random.Random(4)
    words = "river stone cloud light paper green seven north early sound table responsibility understanding".split()
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [f"{say(20)} {'_'.join(rng.sample(words, 3))} {say(9)}" for _ in range(400)]
    texts += [f'{say(9)} token = "{rng.randbytes(20).hex()}" {say(9)}' for _ in range(30)]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return credentials.learn_secrets(credentials.findings_from_patterns(documents))


def _added(spark, model, texts):
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = credentials.find_secrets(documents, model).collect()
    return {r.doc_id: [(f.start, f.end) for f in r.findings if f.kind == "model"] for r in found}


def test_network_finds_keys_of_formats_it_has_not_learned(spark, model):
    rng = random.Random(8)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    keys = [make(pick) for make in FORMATS.values() for _ in range(60)]
    found = _added(spark, model, [f"é use {key} from now on" for key in keys])
    recall = sum((6, 6 + len(key)) in found[k] for k, key in enumerate(keys)) / len(keys)
    assert recall >= 0.9
    harmless = _added(spark, model, [f"é use {name} from now on" for name in HARMLESS])
    assert sum(map(bool, harmless.values())) <= 1


def test_whole_candidates_are_read(spark, model):
    rng = random.Random(9)
    key = "".join(rng.choice(ALNUM) for _ in range(40))
    late = "stone_" * 40 + key  # a made-up key behind the start of a long run
    assert _added(spark, model, [late]) == {0: [(0, len(late))]}


def test_patterns_equal_brute_force_next_to_the_network(spark, model):
    """Base spans of random texts, made up of fragments that nearly match, are those of the plain patterns."""
    rng = random.Random(10)
    parts = ["token", "API_KEY", "Passwd", " = ", ":", '"', "'", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "abcdef", "é", "\n", " ", "K", "x/y="]
    texts = [None, "", "a" * 200_000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in credentials.find_secrets(documents, model).collect():
        text = texts[row.doc_id] or ""
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected.sort(key=lambda x: (x[1], credentials.KINDS.index(x[0])))
        assert [tuple(f) for f in row.findings if f.kind != "model"] == expected

"""Source divergence against plain Python on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gridlens.llm import divergence
from gridlens.llm.divergence import source_divergence, term_counts

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, top):
    """The definition, term by term and pair by pair."""
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(terms.keys())
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for known, s in used if known == lang]

        def share(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        whole = share(sum((used[lang, s] for s in sources), Counter()))
        shares = {s: share(used[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(far(shares[s][t], shares[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(shares[s][t], whole[t]), t.encode(), t) for t in kept if used[lang, s][t] and shares[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["Ärger", "the", "The", "of", "naïve", "字", "x1y", "don't", "A", "𝒳y", "é"] + [f"w{chr(97 + i)}" for i in range(20)]
    made = [(i, " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(0, 60))),
             draw.choice(["en", "en", "de"]), f"s{min(draw.randint(0, 7), 4)}", "x", 1) for i in range(200)]
    odd = [(900, None, None, None, None, None), (901, "", "en", "silent", None, 2), (902, " \n\t1 2", "en", None, "y", 3),
           (903, "the of " * 40_000, "en", "s0", None, None), (None, "the the", "en", "s1", None, None)]
    return made + odd + made[:5] + [(950, "alone", "fr", "only", None, None)]


def test_matches_the_definition(spark, rows):
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=6, top=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 6, 4)


def test_counts_passed_on_early_add_up(rows, monkeypatch):
    columns = [pa.array([r[i] or "" for r in rows]) for i in (2, 3)] + [pa.array([(r[1] or "").encode() for r in rows])]
    batches = pa.RecordBatch.from_arrays(columns, ["lang", "source", "text"])
    sums = []
    for held in (divergence.HELD_TERMS, 3):
        monkeypatch.setattr(divergence, "HELD_TERMS", held)
        total, made = Counter(), 0
        for part in divergence._count_batches([batches.slice(0, 90), batches.slice(90)]):
            made += part.num_rows
            for lang, source, term, n, documents in zip(*(c.to_pylist() for c in part.columns)):
                total[lang, source, term, "n"] += n
                total[lang, source, term, "documents"] += documents
        sums.append((made, total))
    assert sums[0][1] == sums[1][1] and sums[0][0] < sums[1][0]


def test_long_texts_are_split_at_blanks(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    assert term_counts("One two-three ONE  éa two".encode()) == {b"one": 2, b"two": 2, b"three": 1, "éa".encode(): 1}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

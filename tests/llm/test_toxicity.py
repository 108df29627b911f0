"""Toxicity scores by held-out accuracy on made-up texts, where only whole texts are marked."""

import random

import pytest

from gridlens.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, score string, toxic string"
PLAIN = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(300)]
# Made-up insults; the second appears in a different form each time.
INSULTS = ["zgrobnik", "wuffelpat{}"]


def made(n, seed, toxic_share=0.2):
    draw, rows = random.Random(seed), []
    for i in range(n):
        sentences = [" ".join(draw.choices(PLAIN, k=draw.randint(3, 20))).capitalize() + "." for _ in range(draw.randint(1, 30))]
        toxic, place = draw.random() < toxic_share, None
        if toxic:
            place = draw.randrange(len(sentences))
            word = draw.choice(INSULTS).format(draw.choice(PLAIN))
            sentences[place] = sentences[place][:-1] + f" {word}!"
        before = len(" ".join(sentences[:place])) if place else 0
        rows.append((seed * 10_000 + i, " ".join(sentences), before, int(toxic)))
    return rows


@pytest.fixture(scope="module")
def known():
    return made(900, 1)


def scores(spark, known, rows):
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t, *_ in known] + rows, SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, _, y in known] + [(None, 1), (5, None), (77, 1)], "doc_id long, toxic int")
    return toxicity_scores(docs, labels)


def test_unseen_texts_and_their_toxic_sentence(spark, known):
    new = made(400, 2)
    got = {r.doc_id: r for r in scores(spark, known, [(i, t, None, None) for i, t, *_ in new]).collect()}
    right = sum(got[i].predicted == y for i, _, _, y in new)
    assert right >= 0.98 * len(new)
    found = [(got[i].offending, before) for i, _, before, y in new if y and got[i].predicted]
    assert found and all(len(o) == 1 and o[0].start == before for o, before in found)


def test_odd_rows(spark, known):
    long = "abc def. " * 60_000
    rows = [(1, None, None, None), (2, "", None, None), (3, " \n\t!?", None, None), (None, "abc", None, None),
            (4, long, None, None), (5, long + "zgrobnik.", None, None), (6, known[0][1], None, None), (6, known[0][1], None, None)]
    got = [r for r in scores(spark, known, rows).collect() if r.doc_id is None or r.doc_id < 10]
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].score == by_id[2].score == min(r.score for r in got)
    assert by_id[4].predicted == 0 and by_id[5].predicted == 1
    assert len({r.score for r in got if r.doc_id == 6}) == 1


def test_nothing_to_learn_from(spark, known):
    docs = spark.createDataFrame([(1, "abc zgrobnik.", None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        assert [r.predicted for r in toxicity_scores(docs, marks).collect()] == [0]
    assert toxicity_scores(docs.limit(0), labels).collect() == []

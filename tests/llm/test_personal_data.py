"""Finding personal data. All names, addresses and numbers here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from raidlens.llm.personal_data import (KINDS, digits_of, find_personal_data, is_card, luhn, may_follow, other_notation,
                                        rule_spans, tagged_spans, train)
from raidlens.llm.sequence_tagger import Tagger

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    valid = {"email": lambda t: True, "ip": lambda t: max(map(int, t.split("."))) < 256, "card": is_card,
             "phone": lambda t: 9 <= len(digits_of(t)) <= 15}
    found = [(*m.span(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if valid[kind](m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def card(rng):
    number = "".join(rng.choices("0123456789", k=15))
    return next(number + d for d in "0123456789" if luhn(number + d))


def sentence(rng, kind):
    words = rng.choices("tree river walks under bright stone over small house".split(), k=14)
    made = {"email": lambda: f"{rng.choice(words)}.{rng.randint(1, 99)}@{rng.choice(words)}.example.org",
            "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), "card": lambda: card(rng),
            "phone": lambda: f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}", None: lambda: f"version {rng.randint(1, 99999)}"}
    span = made[kind]()
    before, after = " ".join(words[:7]) + " ", " " + " ".join(words[7:])
    return before + span + after, len(before), len(before) + len(span), kind


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choices(["a@b.c", "@", ".", "12", "4", "+1", " ", "-", "(", "25.6", "é", "4111111111111111", "1.2.3.4", "x"],
                                   k=rng.randint(0, 14)))
        assert rule_spans(text) == plain_spans(text), text
    assert rule_spans("a" * 300_000 + "7" * 300_000 + "." * 300_000 + "+1" + "(" * 300_000) == []


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(0)
    tagger = Tagger(10, may_follow(), hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    x, tags = rng.integers(0, 10, (7, 4)), np.zeros((7, 4), int)
    tags[2], tags[3], tags[5, :2] = 1, 2, 5
    _, found = tagger.gradients(x, tags)
    for name, gradient in found.items():
        w, at = tagger.weights[name], (int(x[3, 0]), 1) if name.startswith("in") else (1, 2)[-gradient.ndim :]
        values = []
        for change in (1e-3, -2e-3):
            w[at] += change
            values.append(tagger.gradients(x, tags)[0])
        w[at] += 1e-3
        assert gradient[at] == pytest.approx((values[0] - values[1]) / 2e-3, abs=1e-4)


def test_tagger_finds_unseen_notations():
    rng = random.Random(2)
    tagger = train([sentence(rng, kind) for kind in (*KINDS, None) for _ in range(150)])
    texts, wanted = [], []
    for i in range(200):
        text, start, end, kind = sentence(rng, KINDS[i % 4])
        new = other_notation(kind, text[start:end], rng)
        lead = "stone river " * (i % 9)
        texts.append(lead + text[:start] + new + text[end:])
        wanted.append((len(lead) + start, len(lead) + start + len(new), kind))
    found = tagged_spans(tagger, texts)
    assert sum(w in spans for w, spans in zip(wanted, found)) >= 150
    assert not any(tagged_spans(tagger, [sentence(rng, None)[0] for _ in range(200)]))


def test_spans_of_a_table(spark):
    rng = random.Random(3)
    docs = [(i, sentence(rng, (*KINDS, None)[i % 5])[0], "clash") for i in range(200)]
    docs += [(200, None, ""), (201, "", ""), (None, "a@b.org", ""), (202, "word " * 60_000 + "a@b.org", ""), (3, docs[3][1], "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, spans string")
    got = find_personal_data(table).collect()
    assert len(got) == len(docs)
    texts = {}
    for i, text, _ in docs:
        texts[i] = [(s, e, kind) for s, e, kind in rule_spans(text or "")]
    for r in got:
        assert [(s.start, s.end, s.kind) for s in r.spans if s.rule] == texts[r.doc_id]
    assert find_personal_data(table.limit(0)).count() == 0
    assert find_personal_data(table.filter("doc_id = 4")).first().spans == []

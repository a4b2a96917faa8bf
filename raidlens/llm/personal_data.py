"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Exact rules find the usual notations. A sequence tagger, trained on the rules' own finds written in other
notations, adds spans that the rules miss, such as ``name (at) host (dot) org`` or a number without its plus.
Every such span must still hold a valid number or address, and none replaces or touches a find of the rules.
"""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm.sequence_tagger import Tagger
from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters of a window, and how far the next one is. A character is tagged by the window that shows most around it.
WINDOW, STEP = 80, 40
#: What a span must hold: without any of these, a stretch of text is not looked at.
SIGN = re.compile(r"[0-9@]|[(\[] ?(?:at|AT) ?[)\]]")
#: Labelled windows per kind that the tagger learns from at most, and windows without a span.
MAX_LABELLED, MAX_PLAIN = 600, 1600
BLOCK = 1 << 20

#: Character classes: digits, letters by case, and every other ASCII character for itself.
CLASS = np.array([1 if chr(i).isdigit() else 2 if chr(i).islower() else 3 if chr(i).isupper() else 4 + i for i in range(128)] + [2])
TAGS = 1 + 2 * len(KINDS)
SPANS = "array<struct<kind: string, start: int, end: int, rule: boolean>>"


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in text.split("."))


def is_card(text: str) -> bool:
    number = digits_of(text)
    return 12 <= len(number) <= 19 and luhn(number)


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right. Each @ is looked at once, so long runs of letters cost no more than others."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all finds of the exact rules, by start and then by kind."""
    found = [(*span, "email") for span in emails(text)]
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def plain_notation(kind: str, text: str) -> str:
    """A span without the brackets and words that hide an address."""
    if kind in ("email", "ip"):
        text = re.sub(r"\s*[(\[]\s*(?:at|AT|@)\s*[)\]]\s*| @ ", "@", text)
        text = re.sub(r"\s*[(\[]\s*(?:dot|DOT|\.)\s*[)\]]\s*", ".", text)
    return text


def valid_span(kind: str, text: str) -> bool:
    """Whether a span of the tagger holds what its kind needs."""
    text = plain_notation(kind, text)
    if kind == "email":
        return emails(text) == [(0, len(text))]
    if kind == "ip":
        return bool(IP.fullmatch(text)) and is_ip(text)
    return is_card(text) if kind == "card" else is_phone(text) and not re.search("[A-Za-z]", text)


def other_notation(kind: str, text: str, rng: Random) -> str:
    """A find of the rules as people write it to hide or to shorten it."""
    if kind == "email":
        name, host = text.split("@", 1)
        at, dot = rng.choice([(" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", "."), (" @ ", ".")])
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return text.replace(".", rng.choice(["[.]", "(.)", "[dot]"]))
    number = digits_of(text)
    if kind == "card":
        return rng.choice([".", "/", "_", "  ", " - "]).join(number[i : i + 4] for i in range(0, len(number), 4))
    country, area, rest, last = number[:-10], number[-10:-7], number[-7:-4], number[-4:]
    gap = rng.choice([" ", "-", "."])
    return rng.choice([f"({area}) {rest}-{last}", gap.join([area, rest, last]), gap.join(["00" + country, area, rest, last]),
                       "/".join(["+" + country, area, rest, last]), gap.join([country or "1", area, rest, last])])


def windows_of(text: str) -> list[int]:
    """Starts of the windows whose middles show every sign in the text with STEP characters on both sides."""
    starts, edge = [], (WINDOW - STEP) // 2
    for m in SIGN.finditer(text):
        first = max(-1, (m.start() - STEP - edge) // STEP)
        last = (min(m.end() + STEP, len(text)) - 1 - edge) // STEP
        starts += range(max(first, starts[-1] + 1) if starts else first, last + 1)
    return [s * STEP for s in starts]


def classes(text: str, start: int) -> np.ndarray:
    """Character classes of the window at ``start``; 0 where the text has none."""
    out = np.zeros(WINDOW, np.int64)
    codes = np.frombuffer(text[max(0, start) : start + WINDOW].encode("utf-32-le", "surrogatepass"), np.uint32)
    at = max(0, -start)
    out[at : at + len(codes)] = CLASS[np.minimum(codes, 128)]
    return out


def may_follow() -> np.ndarray:
    """Tags are 0 for none, then two per kind: its first character and the others. The latter follow only their kind."""
    allowed = np.ones((TAGS, TAGS), bool)
    for inside in range(2, TAGS, 2):
        allowed[:, inside] = False
        allowed[[inside - 1, inside], inside] = True
    return allowed


def labelled_window(text: str, start: int, end: int, kind: str | None, rng: Random) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags of a stretch of text around one find, written in its own or another notation."""
    if kind is not None and rng.random() < 0.7:
        new = other_notation(kind, text[start:end], rng)
        text, end = text[:start] + new + text[end:], start + len(new)
    shift = rng.randint(max(0, end - WINDOW), max(0, start)) if end - start < WINDOW else start
    tags = np.zeros(WINDOW, np.int64)
    if kind is not None:
        first = 1 + 2 * KINDS.index(kind)
        tags[start - shift : end - shift] = first + 1
        tags[start - shift] = first
    return classes(text, shift), tags


def train(examples: list[tuple[str, int, int, str | None]], seed: int = 3, rounds: int = 300) -> Tagger:
    """A tagger that has learnt from (text, start, end, kind); without a kind the text holds no span."""
    rng = Random(seed)
    pairs = [labelled_window(*e, rng) for e in examples for _ in range(2)]
    tagger = Tagger(4 + 128, may_follow())
    tagger.fit(np.array([x for x, _ in pairs]), np.array([y for _, y in pairs]), rounds=rounds)
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Spans that the tagger adds to each text.

    Windows overlap by half. Each character takes the tag of the window in whose middle it lies, and spans
    are read off the joined tags, so one that crosses windows is found whole.
    """
    starts = [(i, s) for i, text in enumerate(texts) for s in windows_of(text)]
    found, middle = [[] for _ in texts], slice((WINDOW - STEP) // 2, (WINDOW + STEP) // 2)
    before = None
    for block in range(0, len(starts), 1024):
        part = starts[block : block + 1024]
        tags = tagger.decode(np.array([classes(texts[i], s) for i, s in part]))[:, middle]
        for row in np.flatnonzero(tags.any(axis=1)):
            i, s = part[row]
            for at in np.flatnonzero(tags[row]).tolist():
                place, kind = s + middle.start + at, KINDS[(int(tags[row, at]) - 1) // 2]
                if before and before == (i, place, kind) and tags[row, at] % 2 == 0:
                    found[i][-1][1] = place + 1
                else:
                    found[i].append([place, place + 1, kind])
                before = (i, place + 1, kind)
    return [[(s, e, kind) for s, e, kind in spans if valid_span(kind, texts[i][s:e])] for i, spans in enumerate(found)]


def _pieces(texts: list[str]):
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK or i == len(texts) - 1:
            yield texts[start : i + 1]
            start, size = i + 1, 0


def training_examples(docs: DataFrame, text_col: str, seed: int) -> list[tuple[str, int, int, str | None]]:
    """Stretches of text around finds of the rules, and some with digits but without a find.

    All texts are read; of each kind the MAX_LABELLED stretches with the lowest hash are taken.
    """
    def cut(batches):
        for b in batches:
            rows = []
            for text in b.column(0).to_pylist():
                spans = rule_spans(text or "") if text and SIGN.search(text) else []
                for start, end, kind in spans:
                    if end - start < WINDOW - 20 and sum(s < end and start < e for s, e, _ in spans) == 1:
                        low = max(0, start - WINDOW)
                        rows.append((text[low : end + WINDOW], start - low, end - low, kind))
                for m in re.finditer("[0-9]+", text or ""):
                    low, high = max(0, m.start() - WINDOW // 2), m.start() + WINDOW // 2
                    if not any(s < high and low < e for s, e, _ in spans):
                        rows.append((text[low:high], 0, 0, None))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.int32(), pa.int32(), pa.string()))], names=["text", "start", "end", "kind"])

    found = write_read(docs.select(text_col).mapInArrow(cut, "text string, start int, end int, kind string").distinct(),
                       fresh_dir(docs.sparkSession, "personal-data"))
    order = F.xxhash64(F.lit(seed), "text", "start"), "text", "start"
    rows = found.filter("kind is null").orderBy(*order).limit(MAX_PLAIN)
    for kind in KINDS:
        rows = rows.unionByName(found.filter(F.col("kind") == kind).orderBy(*order).limit(MAX_LABELLED))
    return sorted(map(tuple, rows.collect()), key=lambda r: (r[0], r[1], r[3] or ""))


def find_personal_data(docs: DataFrame, seed: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, by start and then by kind.

    A span has its kind, start and end (characters from 0, end exclusive) and ``rule``: whether an exact rule
    found it. Null and empty texts have no spans; repeated rows and null ids are treated like any other row.
    When the rules find nothing anywhere there is nothing to learn from, and only they are applied.
    """
    examples = training_examples(docs, text_col, seed)
    tagger = train(examples, seed) if any(kind for *_, kind in examples) else None

    def find(batches):
        for b in batches:
            rows = []
            for texts in _pieces([t or "" for t in b.column(1).to_pylist()]):
                added = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
                for text, more in zip(texts, added):
                    spans = rule_spans(text) if SIGN.search(text) else []
                    more = [m for m in more if not any(s < m[1] and m[0] < e for s, e, _ in spans)]
                    both = [(*s, True) for s in spans] + [(*m, False) for m in more]
                    rows.append([{"kind": kind, "start": s, "end": e, "rule": rule} for s, e, kind, rule in sorted(
                        both, key=lambda x: (x[0], KINDS.index(x[2])))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, kind)], names=[id_col, "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(find, f"`{id_col}` {kind}, spans {SPANS}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: how much of each kind the rules find, and the places of all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    rules = F.filter("spans", lambda s: s["rule"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(F.encode(listed(rules), "UTF-8"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

"""Finding and masking e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A character tagger, trained on spans that those
patterns label in the corpus and on made-up variants, adds forms that they miss, such as
a phone number without its plus sign. It reads overlapping windows around every digit and
at sign, since no kind does without one. A span that reaches a window's edge is read again
in wider windows around it, until it lies whole inside one; the widest holds any e-mail
address of the longest length allowed, 320 characters. An address with a space beside its
at sign is also taken without the tagger if its first part holds a digit or a mark, which
plain words before an at sign do not. What the windows propose is then settled for the
text as a whole: the surest proposals win, none may overlap another or a pattern's span,
and each has to pass its kind's own test.

Null texts count as empty. Repeated rows get equal answers. An empty corpus trains on the
made-up examples alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.llm.scan import slices
from unifold.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
WINDOW, MARGIN, SAMPLE, SURE = 64, 16, 500, 0.9
WIDEST, TRAINING = 1024, 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The pattern of an address cannot begin inside a run of digits whose start fails.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPACED_AT = re.compile(r"\s@\s?|@\s")
_ANCHOR = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


_TESTS = {
    "email": lambda text: re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[A-Za-z]{2,}", text) is not None,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda text: _is_phone(text) and re.fullmatch(r"[0-9()+./\s-]+", text) is not None,
}


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        free = domain.end() if domain and start < at else at + 1
        if domain and start < at:
            yield "email", start, free
        at = text.find("@", free)


def _spaced_emails(text: str) -> Iterator[Span]:
    """Addresses with a space beside the at sign that cannot be plain words."""
    for at in _SPACED_AT.finditer(text):
        before = text[max(0, at.start() - 64) : at.start()]
        local = before[len(before.rstrip(_LOCAL)) :]
        domain = _DOMAIN.match(text, at.end())
        if domain and re.search("[0-9._+-]", local[1:]):
            yield "email", at.start() - len(local), domain.end()


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    found = list(_emails(text))
    if re.search("[0-9]", text):
        for kind, pattern, test in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if test(m.group())]
    return found


def _windows(text: str) -> list[int]:
    """Starts of windows that hold every anchor with text on both sides; near ones overlap."""
    starts: list[int] = []
    for anchor in _ANCHOR.finditer(text):
        if not starts or anchor.start() >= starts[-1] + WINDOW - MARGIN:
            starts.append(max(0, anchor.start() - WINDOW // 2))
    return starts


def _cut(text: str, start: int, width: int = WINDOW) -> np.ndarray:
    window = np.zeros(width, np.int64)
    own = codes(text[start : start + width])
    window[: len(own)] = own
    return window


def _labels(spans: list[Span], start: int) -> np.ndarray:
    labels = np.zeros(WINDOW, np.int64)
    for kind, first, end in spans:
        a, b = max(first - start, 0), min(end - start, WINDOW)
        if a < b:
            labels[a:b] = 2 * KINDS.index(kind) + 2
            if first >= start:
                labels[a] -= 1
    return labels


def _made_up(random: np.random.Generator) -> tuple[str, str | None]:
    """An invented span of some kind in one of several layouts, or a number that is none."""
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(random.choice(list("abcdefghilmnoprstuv"), random.integers(3, 9)))
    pick = lambda *options: options[random.integers(len(options))]
    kind = pick(*KINDS, None, None)
    if kind == "email":
        return word() + pick("", ".", "_") + pick(word(), digits(2)) + pick("@", "@", " @ ") + word() + pick(".com", ".org", ".net", ".co.uk"), kind
    if kind == "ip":
        return pick(".", ".", " . ").join(str(random.integers(0, 256)) for _ in range(4)), kind
    if kind == "card":
        body = digits(15)
        number = next(body + str(k) for k in range(10) if _is_card(body + str(k)))
        return pick("", " ", "-", ".").join(number[k : k + 4] for k in range(0, 16, 4)), kind
    if kind == "phone":
        gap = pick(" ", "-", ".", "/")
        return pick("+", "+", "") + pick("", "1 ", "44 ") + pick("({})", "{}").format(digits(3)) + gap + digits(3) + gap + digits(4), kind
    return pick(digits(4), digits(2) + ":" + digits(2), digits(1) + "." + digits(2), word() + digits(3), digits(6), f"{digits(8)}{word()}{digits(5)}", digits(24)), None


def trained_tagger(texts: list[str], made_up: int = 1500, seed: int = 4) -> Tagger:
    """A tagger from texts, labelled by the patterns, and made-up spans set into them.

    It learns from at most ``TRAINING`` times as many windows as there are texts, drawn at
    random from all windows of all texts.
    """
    random = np.random.default_rng(seed)
    windows, labels, around = [], [], []
    spans = [pattern_spans(text) for text in texts]
    places = [(row, start) for row, text in enumerate(texts) for start in _windows(text)]
    drawn = np.random.default_rng(seed + 1).permutation(len(places))[: TRAINING * len(texts)]
    for row, start in (places[k] for k in sorted(drawn)):
        windows.append(_cut(texts[row], start))
        labels.append(_labels(spans[row], start))
    around += [text[:WINDOW] for text in texts]
    around = [re.sub("[0-9@+]", "", text) for text in around] or ["some words around it and then"]
    for _ in range(made_up):
        span, kind = _made_up(random)
        before = around[random.integers(len(around))][: random.integers(0, 30)] + " "
        text = before + span + " " + around[random.integers(len(around))]
        windows.append(_cut(text, 0))
        labels.append(_labels([(kind, len(before), len(before) + len(span))] if kind else [], 0))
    tagger = Tagger(KINDS)
    tagger.train(np.stack(windows), np.stack(labels))
    return tagger


def _may_go_on(kind: str, part: str) -> bool:
    """Whether a longer span that holds this part can still be of its kind."""
    return part.count("@") < 2 if kind == "email" else len(_digits(part)) < 20


def _proposed(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[set[tuple[float, Span]]]:
    """Every whole span that may be added to the known ones of each text, with its confidence."""
    proposed = [{(1.0, span) for span in _spaced_emails(text)} for text in texts]
    #: Windows by row and start, each with the parts of spans it is to complete; none at first.
    places: dict[tuple[int, int], list[Span]] = {(row, start): [] for row, text in enumerate(texts) for start in _windows(text)}
    width = WINDOW
    while places and width <= WIDEST:
        parts, rows = set(), list(places)
        most = 512 * WINDOW // width
        for k in range(0, len(rows), most):
            group = rows[k : k + most]
            for (row, start), spans in zip(group, tagger.spans(np.stack([_cut(texts[row], start, width) for row, start in group]))):
                wanted = places[row, start]
                for kind, a, b, sure in spans:
                    span = kind, start + a, min(start + b, len(texts[row]))
                    if wanted and not any(span[1] < end and first < span[2] for _, first, end in wanted):
                        continue
                    if (a > 0 or start == 0) and (b < width or start + width >= len(texts[row])):
                        proposed[row].add((sure, span))
                    elif _may_go_on(kind, texts[row][span[1] : span[2]]):
                        parts.add((row, span))
        width *= 2
        places = {}
        for row, span in sorted(parts):
            whole = [*known[row], *(own for _, own in proposed[row])]
            if not any(first <= span[1] and span[2] <= end for _, first, end in whole):
                # Starts on a coarse grid let neighbouring parts share a window.
                start = max(0, (span[1] + span[2] - width) // 2)
                places.setdefault((row, start - start % (width // 8)), []).append(span)
    return proposed


def added_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text beside the known spans."""
    proposed = [
        [(sure, span) for sure, span in spans if sure >= SURE and _TESTS[span[0]](text[span[1] : span[2]])]
        for text, spans in zip(texts, _proposed(texts, known, tagger))
    ]
    found = []
    for text, own, spans in zip(texts, known, proposed):
        taken = np.zeros(len(text) if spans else 0, bool)
        for _, a, b in own if spans else []:
            taken[a:b] = True
        kept = []
        for _, span in sorted(spans, key=lambda x: (-x[0], x[1])):
            if not taken[span[1] : span[2]].any():
                taken[span[1] : span[2]] = True
                kept.append(span)
        found.append(kept)
    return found


def corpus_tagger(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Tagger:
    """A tagger trained on at most ``sample`` of the texts that hold a digit or an at sign.

    They are sought among ten times as many texts, those of the lowest hashes, however large the table.
    """
    part = 10 * sample / max(1, docs.count())
    low = docs.select(docs[text].alias("text")).where(F.xxhash64("text") / 2.0**64 + 0.5 <= part)
    rows = low.where(F.col("text").rlike("[0-9@]"))
    return trained_tagger([row["text"] for row in rows.orderBy(F.xxhash64("text")).limit(sample).collect()])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def _found(column: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text with the patterns' spans and the tagger's."""
    texts = [text or "" for text in column.to_pylist()]
    known = [pattern_spans(text) for text in texts]
    return zip(texts, known, added_spans(texts, known, tagger))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per kind and the places of all spans of every document.

    ``base_sha256`` digests the spans of the fixed patterns, ``spans`` lists all.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    shipped = docs.sparkSession.sparkContext.broadcast(corpus_tagger(source))
    names = [key, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for _, known, added in _found(part.column("text"), shipped.value):
                counts = [sum(span[0] == kind for span in known) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(known + added)))
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([part.column("key"), *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds))], names=names)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return source.mapInArrow(listed, f"`{key}` {source.schema['key'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans are masked as one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents with their columns, personal data masked; null texts stay null."""
    shipped = docs.sparkSession.sparkContext.broadcast(corpus_tagger(docs, text))
    place = docs.columns.index(text)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], place):
                column = part.column(place)
                texts = [masked(own, known + added) for own, known, added in _found(column, shipped.value)]
                clean = pa.array(texts, column.type, mask=np.asarray(column.is_null()))
                yield part.set_column(place, part.schema.field(place), clean)

    return docs.mapInArrow(cleaned, docs.schema)

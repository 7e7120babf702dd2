"""Find personal data in text: fixed patterns, and candidates that boosted trees judge by format and context.

The fixed patterns know e-mail and network addresses, card and phone numbers
in their plain forms. Generators then propose every other span that might be
one, overlapping and with few misses: numbers in any grouping, and addresses
spelled with words. The trees learn from what the patterns find, also in
disguise, and from proposals that are none. A limit for each kind, set on
texts that the trees have not seen, decides what counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.boosting import BoostedTrees
from tractpanel.llm.columns import spread, text_function

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, stop: bigint, fixed: boolean>>"
Span = tuple[str, int, int]

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGITS = re.compile(r"[0-9]+")
#: Groups of digits that one number is written in at most.
GROUPS = 6
#: Between the groups of one number.
GAP = re.compile(r"[\x20().,/-]{1,3}")
SPELLED = re.compile(r"\x20?[(\[{]at[)\]}]\x20?|\x20at\x20|\x20@\x20", re.IGNORECASE)
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[{]dot[)\]}]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63})+", re.IGNORECASE)
#: Words that announce a kind of personal data, looked for just before it.
HINTS = [
    re.compile(words, re.IGNORECASE)
    for words in (r"mail|contact|write", r"\bip\b|address|host|server", r"card|visa|pay|credit|account", r"phone|call|tel|mobile|fax|contact")
]
HINT_CHARS = 24
#: Larger counts and lengths in a span tell no more than this one.
MOST = 64


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Plain e-mail addresses, found from their @ signs, so that a long run of letters is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start; offsets count code points, the end is exclusive."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def proposed_numbers(text: str) -> Iterator[Span]:
    """Every run of neighbouring digit groups that has as many digits as a phone or card number, or four short groups as an address."""
    groups = [m.span() for m in DIGITS.finditer(text)]
    for i, (start, _) in enumerate(groups):
        digits, dots = 0, 0
        for j in range(i, min(i + GROUPS, len(groups))):
            if j > i:
                between = text[groups[j - 1][1] : groups[j][0]]
                if not GAP.fullmatch(between):
                    break
                dots += between == "."
            digits += groups[j][1] - groups[j][0]
            if digits > 19:
                break
            stop = groups[j][1]
            if j == i + 3 and digits <= 12 and dots:
                yield "ip", start, stop
            elif digits >= 8:
                begin = start - 1 if text[start - 1 : start] in ("+", "(") else start
                yield "card" if digits >= 16 else "phone", begin, stop


def proposed_addresses(text: str) -> Iterator[Span]:
    """E-mail addresses with ``at`` and ``dot`` in words, brackets or between spaces."""
    free = 0
    for m in SPELLED.finditer(text):
        begin = max(free, m.start() - 64)
        start = begin + len(text[begin : m.start()].rstrip(LOCAL))
        domain = SPELLED_DOMAIN.match(text, m.end()) if start < m.start() else None
        if domain:
            yield "email", start, domain.end()
        free = m.end()


def proposals(text: str, taken: Iterable[Span]) -> list[Span]:
    """Proposed spans that touch no taken one."""
    ends, starts, reach = [], [], -1
    for _, start, stop in sorted(taken, key=lambda s: s[1]):
        if start < reach:
            ends[-1] = reach = max(reach, stop)
        else:
            starts.append(start)
            ends.append(stop)
            reach = stop

    def free(span: Span) -> bool:
        at = bisect_left(ends, span[1] + 1)
        return at == len(ends) or starts[at] >= span[2]

    return [s for s in (*proposed_numbers(text), *proposed_addresses(text)) if free(s)]


def side(char: str) -> int:
    """What stands next to a span: nothing or space, a sign, a letter, a digit."""
    return 0 if not char or char.isspace() else 3 if char.isdigit() else 2 if char.isalpha() else 1


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span as numbers up to ``MOST``."""
    kind, start, stop = span
    own = text[start:stop]
    groups = DIGITS.findall(own) if kind != "email" else []
    digits = "".join(groups)
    lengths = [len(g) for g in groups] or [0]
    before = text[max(0, start - HINT_CHARS) : start]
    values = [
        KINDS.index(kind),
        len(digits),
        len(groups),
        max(lengths),
        min(lengths),
        lengths[-1],
        "+" in own,
        "(" in own,
        own.count("-"),
        own.count("."),
        own.count(" "),
        own.count("/") + own.count(","),
        len(digits) >= 16 and luhn(digits),
        len(groups) == 4 and all(int(g) < 256 for g in groups),
        len(re.split(r"\W+", own.rstrip())[-1]),
        side(text[start - 1 : start] if start else ""),
        side(text[stop : stop + 1]),
        bool(HINTS[KINDS.index(kind)].search(before)),
    ]
    return [min(v, MOST) for v in values]


def disguises(text: str, span: Span) -> list[tuple[str, Span]]:
    """A found span in other forms that people write, each in its old surroundings."""
    kind, start, stop = span
    own = text[start:stop]
    if kind == "email":
        forms = [own.replace("@", at).replace(".", dot) for at, dot in ((" at ", " dot "), ("(at)", "."), (" [at] ", "[dot]"), (" @ ", "."))]
    elif kind == "phone":
        bare = re.sub(r"^\+[0-9]{1,3}[\x20.-]?(?=.*[0-9]{3})", "", own)
        forms = [own, bare, re.sub(r"[()]", "", bare).replace(" ", "-"), re.sub(r"[()]", "", bare).replace(" ", ".")]
    elif kind == "card":
        digits = re.sub("[^0-9]", "", own)
        forms = [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in ("", ".", "/")]
    else:
        forms = [own, own.replace(".", ". ")]
    before, after = text[max(0, start - HINT_CHARS) : start], text[stop : stop + 1]
    return [(before + f + after, (kind, len(before), len(before) + len(f))) for f in forms]


def samples(text: str | None) -> list[tuple[list[float], bool]]:
    """Features of a text's finds in disguise, which are personal data, and of proposals that are not.

    A proposed card number with a fitting check digit is left out: it may be real.
    """
    if not text:
        return []
    found = pattern_spans(text)
    good = [features(t, s) for span in found for t, s in disguises(text, span)]
    other = [f for s in proposals(text, found) if not (f := features(text, s))[12]]
    return [(list(map(float, f)), label) for fs, label in ((good, True), (other, False)) for f in fs]


class PersonalDataModel:
    """Boosted trees over span features, and the score from which on each kind counts as personal data."""

    def __init__(self, trees: BoostedTrees, limits: dict[str, float]) -> None:
        self.trees, self.limits = trees, limits

    def spans(self, text: str) -> list[Span]:
        """The best-scored proposals above their kind's limit; of overlapping ones the best."""
        found = pattern_spans(text)
        proposed = proposals(text, found)
        if not proposed:
            return []
        scores = self.trees.score(np.array([features(text, s) for s in proposed], float))
        chosen: list[Span] = []
        starts: list[int] = []
        for score, span in sorted(zip(scores.tolist(), proposed), key=lambda s: (-s[0], s[1][1] - s[1][2], s[1])):
            at = bisect_left(starts, span[1])
            clear = (at == 0 or chosen[at - 1][2] <= span[1]) and (at == len(starts) or starts[at] >= span[2])
            if clear and score >= self.limits[span[0]]:
                starts.insert(at, span[1])
                chosen.insert(at, span)
        return chosen


def limit_for(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the spans are personal data; above 1 if there is none."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum((labels * counts)[order]) / np.cumsum(counts[order])
    last_of_score = np.r_[scores[order][1:] != scores[order][:-1], True] if len(order) else np.empty(0, bool)
    good = np.flatnonzero((right >= precision) & last_of_score)
    return float(max(scores[order][good[-1]], 0.5)) if len(good) else 2.0


def labelled_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often (``count``) spans with the features ``x`` are personal data or not (``y``), over all texts.

    ``held_out`` marks a third of the texts. Features are small numbers, so
    there are few different rows, however many texts there are.
    """
    texts = docs.select(F.col(text).alias("t")).where(F.length("t") > 0)
    cut = text_function(samples, "array<struct<x: array<double>, y: boolean>>")
    spans = texts.select((spread("t") < 1 / 3).alias("held_out"), F.inline(cut("t")))
    return spans.groupBy("held_out", "x", "y").count()


def fit_personal_data(docs: DataFrame, text: str = "text", precision: float = 0.99) -> PersonalDataModel:
    """Fit on the spans of all texts.

    A third of the texts sets the limits, so that ``precision`` of what the
    trees accept is personal data. Texts without any known personal data
    teach nothing, and then only the fixed patterns count.
    """
    rows = labelled_spans(docs, text).orderBy("held_out", "x", "y").collect()
    x = np.array([r["x"] for r in rows] or np.empty((0, 1)), float)
    y, counts = (np.array([r[name] for r in rows], float) for name in ("y", "count"))
    held_out = np.array([r["held_out"] for r in rows], bool)
    trees = BoostedTrees(x[~held_out], y[~held_out], counts[~held_out])
    scores, kinds, truth, counts = trees.score(x[held_out]), x[held_out, 0], y[held_out], counts[held_out]
    limits = {kind: limit_for(scores[kinds == i], truth[kinds == i], counts[kinds == i], precision) for i, kind in enumerate(KINDS)}
    return PersonalDataModel(trees, limits)


def all_spans(text: str | None, model: PersonalDataModel) -> list[tuple[str, int, int, bool]]:
    """Fixed and judged spans, by kind and start."""
    if not text:
        return []
    found = [(*s, True) for s in pattern_spans(text)] + [(*s, False) for s in model.spans(text)]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: PersonalDataModel, out: str = "personal", text: str = "text") -> DataFrame:
    """``docs`` with ``out``: the spans (kind, start, stop, fixed) of all personal data, by kind and start.

    ``fixed`` tells the finds of the fixed patterns. A null or empty text has
    none. ``out`` replaces a column of that name; other columns stay.
    """
    models = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, text_function(lambda value: all_spans(value, models.value), SPANS)(text))


def redact_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with each find replaced by its kind in brackets, such as ``[email]``; overlapping finds become one."""
    models = docs.sparkSession.sparkContext.broadcast(model)

    def cut(value: str | None) -> str | None:
        out, at = [], 0
        for kind, start, stop, _ in sorted(all_spans(value, models.value), key=lambda s: s[1]):
            if start >= at:
                out += [value[at:start], f"[{kind}]"]
            at = max(at, stop)
        return "".join([*out, value[at:]]) if out else value

    return docs.withColumn(text, text_function(cut, "string")(text))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

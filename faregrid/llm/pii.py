"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers written in full.
The field then looks at what else in the document could be one of them: numbers in looser notation
and the names before the ``@``.  Each such mention weighs its own form and the word before it, both
learned from what is written in full.  Mentions that follow each other are linked, and so are equal
and similar ones anywhere in the text.  Messages passed along these links until they settle label a
repeated mention like its full form ("+1 (555) 010-2030 ... 555.010.2030"), and let one clear mention
decide about others of its kind ("call 555.010.2030 ... 555.010.2031").
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # and none
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]{0,2}[0-9]++(?:[\x20().\-/]{1,3}[0-9]++)*+(?![0-9A-Za-z])")
NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}")

BEFORE = re.compile(r"([^\W\d_]+)[\W_]*\Z")
NEARBY = 32  # characters before a mention in which its word is looked for

SAMPLE = 5000
WORD_SEEN = 10  # mentions that a word must stand before to count
# The most that each kind of evidence can weigh, as log-weights.
FORM_LIMIT, WORD_LIMIT, CHAIN_LIMIT, SIMILAR_LIMIT = 4.0, 2.0, 0.5, 2.0
# Log-weight of equal labels on a link between mentions of one number or name.  It is more than all other
# evidence on a mention can weigh, so a link to a base span always decides.
SAME_MENTION = 60.0
IMPOSSIBLE = 10.0  # how much weighs against a label that the form rules out
CERTAIN = 1e9  # log-weight of a base span's label, beyond what any number of links can weigh
ROUNDS = 20


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything written in full, by start, then kind."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        # The longest run of name characters before the @, not reaching into an earlier address.
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, 0))
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


class Mention(NamedTuple):
    start: int
    end: int
    label: int  # 0, or 1 + the kind of a base span
    form: str   # what the mention looks like, a "+" apart
    key: str    # what equal mentions share; empty if too short to tell
    kin: tuple[str, ...] = ()  # each is shared by similar mentions


def _mention(text: str, start: int, end: int, label: int = 0) -> Mention:
    value = text[start:end]
    if "@" in value:
        return Mention(start, end, label, "name", value.partition("@")[0])
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    # A number keeps its last digits with and without its country code.
    key, kin = digits[-10:] if len(digits) >= 7 else "", ()
    if label == 1 + KINDS.index("ip"):
        form = "ip"
    elif len(digits) >= 12 and label != 1 + KINDS.index("phone"):
        form = "card" if _luhn(digits) else "refused"
    else:
        form = "-".join(str(len(group)) for group in groups[-3:])
        # Numbers of one exchange, and a number with and without its area code.
        kin = (f"{digits[-10:-4]}....",) * (len(digits) >= 10) + (digits[-7:],)
    return Mention(start, end, label, form, key, kin)


def _numbers(text: str) -> Iterator[Mention]:
    """Everything with as many digits as a phone or card number.  A longer row of numbers is taken apart
    at its blanks."""
    for m in NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        parts = [m.span()]
        if sum(map(str.isdigit, m[0])) > 19:
            parts = [(m.start() + part.start(), m.start() + part.end()) for part in re.finditer("[^ ]+", m[0])]
        for start, end in parts:
            if 7 <= sum(map(str.isdigit, text[start:end])) <= 19:
                yield _mention(text, start, end)


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[Mention]:
    """The base spans and, clear of them, all else that could be personal data, by start."""
    found = [_mention(text, start, end, kind + 1) for start, end, kind in base]
    names = {m.key for m in found if m.label == 1 and len(m.key) >= 5 and re.search("[0-9._]", m.key)}
    others = list(_numbers(text))
    if names:
        others += [Mention(*m.span(), 0, "name", m[0]) for m in NAME.finditer(text) if m[0] in names]
    free, i = 0, 0
    for mention in sorted(others):
        while i < len(base) and base[i][0] < mention.end:
            free = max(free, base[i][1])
            i += 1
        if mention.start >= free:
            found.append(mention)
            free = mention.end
    return sorted(found)


def word_before(text: str, mention: Mention) -> str:
    """The last word shortly before a mention, in lower case; empty if there is none."""
    word = BEFORE.search(text[max(0, mention.start - NEARBY):mention.start])
    return word[1].lower() if word else ""


def links(found: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of equal and of similar mentions.  Each is linked to the previous one and to the first base
    span that it equals or resembles: links grow with the mentions, not with their pairs."""
    equal: dict[tuple[int, int], None] = {}
    similar: dict[tuple[int, int], None] = {}
    last: dict[str, int] = {}
    first: dict[str, int] = {}
    for i, m in enumerate(found):
        if m.label:
            for shared in (f"={m.key}", *m.kin):
                first.setdefault(shared, i)
    for i, m in enumerate(found):
        for shared in (f"={m.key}",) * bool(m.key) + m.kin:
            for j in {last.get(shared, i), first.get(shared, i)} - {i}:
                (equal if m.key and found[j].key == m.key else similar)[min(i, j), max(i, j)] = None
            last[shared] = i
    return list(equal), list(similar)


class FieldWeights(NamedTuple):
    forms: Mapping[str, np.ndarray]  # log-weight of each label for mentions of a form
    words: Mapping[str, np.ndarray]  # the same for mentions after a word
    chain: np.ndarray                # log-weight of each pair of labels for neighbours
    similar: float                   # log-weight of equal labels for similar mentions


NO_FORM = np.array([3.0] + [0.0] * len(KINDS))
REFUSED = np.array([FORM_LIMIT] + [0.0] * len(KINDS))  # numbers that fail the check of card numbers


def _evidence(text: str, m: Mention, weights: FieldWeights) -> np.ndarray:
    """What a mention's form and the word before it say about its label."""
    if m.label:
        own = np.full(LABELS, -CERTAIN)
        own[m.label] = 0.0
        return own
    if m.form == "refused":
        return REFUSED
    own = weights.forms.get(m.form, NO_FORM) + weights.words.get(word_before(text, m), 0.0)
    possible = {"name": "email", "card": "card"}.get(m.form, "phone")
    return own - IMPOSSIBLE * np.array([False] + [kind != possible for kind in KINDS])


def settle(text: str, found: list[Mention], weights: FieldWeights) -> np.ndarray:
    """The most likely label of every mention, by loopy belief propagation."""
    own = np.array([_evidence(text, m, weights) for m in found])
    equal, similar = links(found)
    ends = [(i, i + 1) for i in range(len(found) - 1)] + equal + similar
    if not ends:
        return own.argmax(1)
    a, b = np.array(ends).T
    kinds = np.repeat([0, 1, 2], [len(found) - 1, len(equal), len(similar)])
    pair = np.stack([weights.chain, SAME_MENTION * np.eye(LABELS), weights.similar * np.eye(LABELS)])[kinds]
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    sent = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        new = (sent + new - new.max(1, keepdims=True)) / 2
        if np.abs(new - sent).max() < 1e-3:
            break
        sent = new
    return belief.argmax(1)


def _counts(text: str) -> Iterator[tuple[str, str, int]]:
    """What one text teaches: labels by form, by word before, of neighbours, and whether similar mentions
    of known label agree."""
    found = mentions(text, base_spans(text))
    known = {m.key: m.label for m in found if m.label and m.key}
    labels = [m.label or known.get(m.key, 0) for m in found]
    for m, label in zip(found, labels):
        if m.form != "refused":
            yield "form", m.form, label
            yield "word", word_before(text, m), label
    for i, j in zip(labels, labels[1:]):
        yield "next", str(i), j
    for i, j in links(found)[1]:
        if labels[i] and labels[j]:
            yield "similar", "", int(labels[i] == labels[j])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> FieldWeights:
    """Learns from at most ``sample`` documents, chosen by a hash of their key, what personal data that is
    written in full looks like, which words it follows and what stands next to it."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for x in frame["text"]:
                counts.update(_counts(x))
        yield pd.DataFrame([(*what, n) for what, n in counts.items()], columns=["what", "a", "b", "n"])

    # Twice as many keys as needed pass the first filter, so few meet in the task that ranks them.
    share = min(1.0, (2 * sample + 100) / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 40)) < int(share * (1 << 40))
    chosen = (docs.select(F.col(key).alias("key")).filter(drawn)
              .orderBy(F.xxhash64("key"), "key").limit(sample))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL")
    counted = (texts.join(F.broadcast(chosen), "key").select("text")
               .mapInPandas(count, "what string, a string, b int, n long")
               .groupBy("what", "a").pivot("b", list(range(LABELS))).agg(F.sum("n")).na.fill(0))
    seen = sum((F.col(str(label)) for label in range(LABELS)), F.lit(0))
    rows = counted.filter((F.col("what") != "word") | (seen >= WORD_SEEN)).collect()
    tables = {what: {row.a: np.array(row[2:], float) for row in rows if row.what == what}
              for what in ("form", "word", "next", "similar")}

    # Without evidence, a mention is taken for no personal data.
    forms = {form: np.log(n + np.exp(NO_FORM)) for form, n in tables["form"].items()}
    usual = sum(tables["form"].values(), np.ones(LABELS))
    usual /= usual.sum()
    words = {word: np.log((n + WORD_SEEN * usual) / (n.sum() + WORD_SEEN) / usual)
             for word, n in tables["word"].items() if word}
    chain = np.ones((LABELS, LABELS)) + [tables["next"].get(str(i), np.zeros(LABELS)) for i in range(LABELS)]
    expected = chain.sum(1, keepdims=True) * chain.sum(0) / chain.sum()
    differ, agree = tables["similar"].get("", np.zeros(LABELS))[:2] + 1
    return FieldWeights({form: np.maximum(n - n.max(), -FORM_LIMIT) for form, n in forms.items()},
                        {word: np.clip(n, -WORD_LIMIT, WORD_LIMIT) for word, n in words.items()},
                        np.clip(np.log(chain / expected), -CHAIN_LIMIT, CHAIN_LIMIT),
                        float(np.clip(np.log(agree / differ), 0, SIMILAR_LIMIT)))


def all_spans(text: str, weights: FieldWeights) -> tuple[list, list]:
    """The base spans, and the same with those that the field adds."""
    base = base_spans(text)
    found = mentions(text, base)
    if len(found) == len(base):
        return base, base
    added = [(m.start, m.end, int(label) - 1) for m, label in zip(found, settle(text, found, weights))
             if label and not m.label]
    return base, sorted(base + added, key=lambda span: (span[0], span[2]))


def personal_data(text: Column, weights: FieldWeights) -> Column:
    """A struct of ``base`` and ``spans``, arrays of (kind, start, end) in code points, end
    exclusive, by start and then kind.  A NULL or empty text has none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("struct<base:array<struct<kind:string,start:long,end:long>>,"
                 "spans:array<struct<kind:string,start:long,end:long>>>")
    def find(texts: pa.Array) -> pa.Array:
        both = [all_spans(x.as_py() or "", weights) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in spans[i]]
                       for spans in both], pa.list_(span)) for i in (0, 1)], ["base", "spans"])

    return find(text)


def redact(text: Column, weights: FieldWeights) -> Column:
    """The text with each piece of personal data replaced by its kind, such as ``[EMAIL]``; NULL
    stays NULL."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        clean = []
        for x in texts.to_pylist():
            parts, free = [], 0
            for start, end, kind in all_spans(x, weights)[1] if x else ():
                if start >= free:
                    parts += [x[free:start], f"[{KINDS[kind].upper()}]"]
                free = max(free, end)
            clean.append("".join(parts) + x[free:] if parts else x)
        return pa.array(clean, pa.string())

    return replace(text)

"""Personal data and credentials in texts.

Mail addresses, IPv4 addresses, card numbers and international phone numbers have fixed
forms and are found by pattern. Credentials (tokens, keys, passwords) have none: a
character tagger, trained from labelled spans, finds them by what they look like and what
stands around them. Every text is scored whole, in overlapping windows; their scores are
blended, windows weighing most in their middle, and decoded once over the whole text, so
no span breaks at a window's edge.

A null or empty text holds nothing. Each row is judged by itself. Offsets count characters.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone", "secret")
WINDOW, STRIDE = 64, 32
WINDOWS_AT_ONCE = 1024
EDGE = 16
"""How many characters a value may reach beyond its tags."""
CHARS_AT_ONCE = 16 * WINDOWS_AT_ONCE * STRIDE
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits whose beginning has none.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/-"
_VALUE = re.compile(r"[A-Za-z0-9_+/-]*")
_AROUND_VALUE = " \t\r\n\"'`=:,;&?<>()[]{}"


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """Walk from ``@`` to ``@``, so long runs of letters cost nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed forms, by kind and then place."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def labelled_examples(count: int = 6000, seed: int = 1) -> list[tuple[str, list[tuple[int, int]]]]:
    """Short texts made up for training, half of them with made-up credentials, and their spans."""
    rng = random.Random(seed)
    letters, hexes = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    cased = letters + letters.upper()
    mixed = cased + "0123456789" * 2 + "_-"
    draw = lambda symbols, low, high: "".join(rng.choices(symbols, k=rng.randint(low, high)))
    ends = ["", "", "", "", ",", ".", "###", "!!", "***", "$$$", "%%%", "&&&", ":", "?", ")", "\n", "'s"]
    names = ["token", "api_key", "secret", "password", "access_token", "API-KEY", "client_secret", "Authorization: Bearer"]

    def word() -> str:
        own = draw(rng.choice(["eeeaaooiiunrstldmhcgpbvzß" + "éñüè", "eeeaonrstdhl", letters]), 1, 12)
        kind = rng.random()
        own = own.capitalize() if kind < 0.1 else own.upper() if kind < 0.15 else draw("日本語テキスト🎉«»–", 1, 8) if kind < 0.18 else own
        if kind > 0.94:
            # Prose also speaks of passwords, and has words that look much like the names above.
            own = rng.choice(names[:4])
            own = own if kind > 0.98 else own[: rng.randint(1, 5)] + draw("eaonrstdh", 1, 5)
        return own + rng.choice(ends)

    prose = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    harmless = [
        lambda: str(rng.randint(0, 99999)), lambda: f"{rng.randint(1, 31)}.{rng.randint(1, 12)}.{rng.randint(1900, 2100)}",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), lambda: draw("0123456789", 12, 19),
        lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", lambda: f"{draw(letters, 3, 9)}{rng.randint(1, 99)}@{draw(letters, 3, 9)}.example.com",
        lambda: f"https://{draw(letters, 3, 12)}.example.com/{draw(letters, 2, 9)}/{rng.randint(1, 9999)}", lambda: f"Version {rng.randint(1, 9)}.{rng.randint(0, 9)}",
        lambda: draw(letters, 15, 35) + str(rng.randint(0, 99)), lambda: prose(8, 14), lambda: prose(8, 14), lambda: draw(letters, 12, 40),
        lambda: f"{draw(letters, 2, 9)}{rng.choice([' = ', '=', ': '])}{draw(letters, 2, 12)}", lambda: f'{draw(letters, 2, 9)} = "{draw(letters, 2, 12)}"',
        lambda: f"<|{draw(cased, 4, 12)}|>", lambda: draw("#*%$&!-=.", 3, 30),
    ]
    long = [lambda: draw(hexes, 24, 64), lambda: draw(hexes, 32, 40), lambda: draw(mixed, 20, 44), lambda: ".".join(draw(mixed, 12, 24) for _ in range(3))]
    short = [lambda: draw(mixed[:-2], 6, 14), lambda: draw(letters, 6, 14), lambda: draw(cased, 8, 40), lambda: draw(letters, 4, 9) + str(rng.randint(0, 9999))]
    # How fields are written without blanks: before all, after a name, after its value, between fields, after all.
    packed = [('{"', '":"', '"', ',"', "}"), ("?", "=", "", "&", ""), ("", "='", "'", ";", ";"), ("{", ':"', '"', ",", "}")]
    plain = [lambda: draw(letters, 2, 9), lambda: str(rng.randint(0, 99999)), lambda: draw(letters, 2, 6) + "-" + draw(letters, 2, 6)]
    out = []
    for k in range(count):
        before, after = prose(0, 6)[-rng.randint(1, 40) :], prose(0, 6)
        if k % 4 == 1:
            # Only a long value is told from prose when no sign of assignment leads to it.
            kinds, signs = rng.choice([(long, [" = ", "=", ": ", " "]), (short, [" = ", "=", ": "])])
            body, quote = rng.choice(kinds)(), rng.choice(['"', '"', "'", ""])
            lead = f"{before} {rng.choice(names)}{rng.choice(signs)}{quote}"
            text, spans = f"{lead}{body}{quote} {after}", [(len(lead), len(lead) + len(body))]
        elif k % 4 == 3:
            opening, middle, closing, between, last = rng.choice(packed)
            text, spans = f"{before} {opening}", []
            for n in range(rng.randint(1, 4)):
                secret = rng.random() < 0.6
                body = rng.choice(long + short if secret else plain)()
                text += (between if n else "") + (rng.choice(names[:-1]) if secret else draw(letters, 2, 9)) + middle
                spans += [(len(text), len(text) + len(body))] if secret else []
                text += body + closing
            text += f"{last} {after}"
        else:
            text, spans = f"{before} {rng.choice(harmless)()} {after} {rng.choice(harmless)()}", []
        out.append((text, spans))
    return out


def _padded(texts: list[str]) -> np.ndarray:
    """The symbols of all texts, each filled up to whole strides, with a stride of padding before, between and after them."""
    return np.concatenate([encode("", STRIDE)] + [encode(t, (-(-len(t) // STRIDE) + 1) * STRIDE) for t in texts])


def train(examples: list[tuple[str, list[tuple[int, int]]]], steps: int = 900) -> Tagger:
    """Fit a tagger on windows cut at random from labelled texts."""
    rng = random.Random(0)
    codes, tags = [], []
    for text, spans in examples:
        row = _padded([text])
        own = np.zeros(len(row), np.int64)
        for start, stop in spans:
            own[STRIDE + start : STRIDE + stop] = 2
            own[STRIDE + start] = 1
        at = rng.randint(0, len(own) - WINDOW)
        codes.append(row[at : at + WINDOW])
        tags.append(own[at : at + WINDOW])
    tagger = Tagger()
    tagger.fit(np.array(codes), np.array(tags), steps)
    return tagger


@cache
def default_tagger() -> Tagger:
    return train(labelled_examples())


def _values(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
    """The value under each run of tags.

    The tagger may miss an edge by a few characters, so a value ends where its symbols end,
    if that is near. Runs of tags that then touch are one value.
    """
    inside = np.concatenate([[0], tags, [0]])
    starts = np.flatnonzero((inside[1:-1] == 1) | (inside[1:-1] > 0) & (inside[:-2] == 0))
    stops = np.flatnonzero((inside[1:-1] > 0) & (inside[2:] != 2)) + 1
    out: list[tuple[int, int]] = []
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        while start < stop and text[start] in _AROUND_VALUE:
            start += 1
        while start < stop and text[stop - 1] in _AROUND_VALUE:
            stop -= 1
        free = out[-1][1] if out else 0
        if start == stop or stop <= free:
            continue
        least = max(free, start - EDGE)
        while start > least and text[start] in _SYMBOLS and text[start - 1] in _SYMBOLS:
            start -= 1
        if text[stop - 1] in _SYMBOLS:
            stop = _VALUE.match(text, stop, stop + EDGE).end()
        if out and start <= free:
            start = out.pop()[0]
        out.append((start, stop))
    return out


def find_credentials(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """``secret`` spans of each text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None] / (STRIDE + 1)

    def settle(part: list[int]) -> None:
        codes = _padded([texts[k] for k in part]).reshape(-1, STRIDE)
        blended = np.zeros((len(codes), STRIDE, 3), np.float32)
        # A window is two strides side by side, so each stride of a text lies in two windows.
        for first in range(0, len(codes) - 1, WINDOWS_AT_ONCE):
            last = min(first + WINDOWS_AT_ONCE, len(codes) - 1)
            scores = tagger.emissions(np.concatenate([codes[first:last], codes[first + 1 : last + 1]], axis=1)) * weight
            blended[first:last] += scores[:, :STRIDE]
            blended[first + 1 : last + 1] += scores[:, STRIDE:]
        at, flat = STRIDE, blended.reshape(-1, 3)
        for k in part:
            tags = tagger.decode(flat[at : at + len(texts[k])])
            if tags.any():
                found[k] = [("secret", *span) for span in _values(texts[k], tags)]
            at += (-(-len(texts[k]) // STRIDE) + 1) * STRIDE

    part, size = [], 0
    for k, text in enumerate(texts):
        if text:
            part.append(k)
            size += len(text)
        if size >= CHARS_AT_ONCE:
            settle(part)
            part, size = [], 0
    if part:
        settle(part)
    return found


def _spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """All spans of each text, patterns first. Every pattern has a digit or ``@``."""
    texts = pc.fill_null(texts, "")
    marked = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    own = texts.to_pylist()
    return [(find_patterns(text) if m else []) + more for text, m, more in zip(own, marked, find_credentials(own, tagger), strict=True)]


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """``doc_id, spans`` for every row; spans have ``kind, start, stop``, ordered by kind as in ``KINDS`` and place."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def find(batches):
        for batch in batches:
            spans = [[{"kind": k, "start": a, "stop": b} for k, a, b in own] for own in _spans(batch.column(1), shared.value)]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, kind)})

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(find, "doc_id bigint, spans array<struct<kind: string, start: bigint, stop: bigint>>")


def redact(docs: DataFrame, text_col: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """The same rows and columns, each span replaced by its kind in angle brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    place = docs.columns.index(text_col)

    def clean(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, free = [], 0
        for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= free:
                parts += [text[free:start], f"<{kind}>"]
            free = max(free, stop)
        return "".join([*parts, text[free:]])

    def run(batches):
        for batch in batches:
            texts = batch.column(place)
            spans = _spans(texts, shared.value)
            changed = [clean(texts[k].as_py(), own) if own else None for k, own in enumerate(spans)]
            mask = pa.array([bool(own) for own in spans], pa.bool_())
            yield batch.set_column(place, text_col, pc.if_else(mask, pa.array(changed, pa.string()), texts))

    return docs.mapInArrow(run, docs.schema)

"""Personal data replaced by surrogates of the same kind and form.

A detected entity is read as a number in the space of all strings of its form:
a digit may become any digit, a vowel any vowel of its script and case, and so
on. A keyed permutation of that space gives the surrogate. The same entity gets
the same surrogate in every document, two entities never share one, none stays
as it was, and no table of replacements is kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows

# A name's first part, and those after it with the small words between them.
NAME = r"[^\W\d_a-zà-ÿа-я][^\W\d_]{1,30}"
NAMES = rf"{NAME}(?:[ -](?:(?:de|del|la|las|los|da|di|van|von|der|den|y) ){{0,3}}{NAME}){{0,3}}"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-]))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d))"
    r"|(?P<card>(?<![\w.+-])(?:[3-6]\d{3}|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)"
    r"(?:(?:[ -]?\d{4}){3}[ -]?\d{1,3}|(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]?\d{6}[ -]?\d{4,5})(?![\w-]))"
    r"|(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
    r"|(?<![\w+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<key>(?<!\w)(?:(?:AKIA|ASIA)[A-Z0-9]{16}|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][\w-]{16,})(?!\w))"
    # The keyword may be part of a longer name, but "secretary" is none. A quoted value ends at its quote.
    r"|(?i:token|secret|password|passwd|api[_-]?key)s?(?:[A-Z\d_-][\w-]*+)?[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
    r"(?P<secret>(?<=\")[^\"\n]{8,}(?=\")|(?<=')[^'\n]{8,}(?=')|[^\s\"'<>,;&(){}\[\]]{8,})"
    r"|(?<!\w)(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Don|Doña|Г-н|Г-жа)\.? "
    rf"(?P<name>{NAMES})(?!\w)"
)
NAME_PART = re.compile(NAME)
# Longer values are replaced piece by piece.
PIECE = 500
TITLES = tuple("Mr Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Sr Don Doña Г-".split())
# What each kind keeps as it is: the network of a card, a country code, the top domain, a key's prefix.
KEPT = {
    "email": re.compile(r"\.[A-Za-z]+\Z"), "card": re.compile(r"\A(?:2\d{3}|\d)"), "phone": re.compile(r"\A\+[1-9]\d{0,2}(?=[ .(-])|\A\+\d"),
    "iban": re.compile(r"\A[A-Z]{2}"), "key": re.compile(r"\A(?:AKIA|ASIA|[a-z]+[-_])"),
}
DIGITS, HEX = "0123456789", "0123456789abcdef"
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Letters that may stand for each other in names: vowels and consonants by script.
SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxz", "àâäáãåèéêëìíîïòóôöõùúûü", "çñ", "аеиоу", "бвгдзклмнпрст", "αεηιου", "βγδζθκλμνπρστφχ")


def neighbours(c: str) -> str:
    """The letters near one of a script without vowels and consonants, such as Chinese."""
    first = ord(c) & ~0x3F
    return "".join(x for x in map(chr, range(first, first + 64)) if x.isalpha()) if first >= 0x3000 and c.isalpha() else c


def form_of(kind: str, text: str) -> list[str]:
    """For every character the characters that may take its place."""
    kept = KEPT[kind].search(text).span() if kind in KEPT and KEPT[kind].search(text) else (0, 0)
    if kind == "secret" and set(text) <= set(HEX):
        return [HEX] * len(text)
    out = []
    for i, c in enumerate(text):
        if kind == "name":
            # A name's last letter often marks its gender.
            last = i + 1 == len(text) or not text[i + 1].isalpha()
            group = c if last else next((g for g in SOUNDS if c.lower() in g), neighbours(c))
            out.append(group.upper() if c.isupper() and len(group.upper()) == len(group) else group)
        elif kept[0] <= i < kept[1]:
            out.append(c)
        else:
            out.append(next((g for g in (DIGITS, *LETTERS) if c in g), c))
    return out


def luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c in DIGITS]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def entities_of(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data in a text, in order.

    A name is known by a title somewhere in the text; then all mentions of it
    count, whole or in part. Later parts that the text also writes in lower case
    are taken for plain words where they stand alone.
    """
    found, names, at = [], set(), 0
    while m := ENTITY.search(text, at):
        kind = m.lastgroup
        start, at = m.span(kind)
        if kind == "card" and not luhn(m[kind]) or kind == "secret" and m[kind].isalpha() and text[start - 1] not in "\"'":
            # Another number may begin within this one. A plain word ("password: instructions") is no secret.
            at = start + 1
            continue
        found.append((start, at, kind))
        if kind == "name":
            first, *others = NAME_PART.findall(m[kind])
            names |= {first, *(n for n in others if not re.search(rf"(?<!\w){n.lower()}(?!\w)", text))}
    if names:
        any_name = "|".join(sorted(names, key=len, reverse=True))
        mentions = re.compile(rf"(?<!\w)(?:{any_name})(?:[ -](?:{any_name}))*(?!\w)")
        ends = [0, *(end for _, end, _ in found)]
        for begin, end in zip(ends, [*(start for start, _, _ in found), len(text)], strict=True):
            found += [(*m.span(), "name") for m in mentions.finditer(text, begin, end)]
    return sorted(found)


@dataclass
class Surrogates:
    """Keyed replacements; hold on to the key to keep them the same over time."""

    key: bytes
    made: dict[tuple[str, str], str] = field(default_factory=dict, repr=False)

    def _permute(self, x: int, size: int, label: bytes, back: bool) -> int:
        """A Feistel permutation of 0 to ``size`` - 1, or its inverse."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        low, width = (1 << half) - 1, -(-half // 8)

        def mix(value: int, step: int) -> int:
            out, part = b"", 0
            while len(out) < width:
                seed = label + bytes([step, part]) + value.to_bytes(width, "little")
                out += blake2b(seed, key=self.key[:64], digest_size=min(64, width)).digest()
                part += 1
            return int.from_bytes(out[:width], "little") & low

        while True:
            left, right = x >> half, x & low
            for step in range(7, -1, -1) if back else range(8):
                left, right = (right ^ mix(left, step), left) if back else (right, left ^ mix(right, step))
            x = left << half | right
            if x < size:
                return x

    def _next(self, x: int, size: int, label: bytes) -> int:
        """The follower of ``x`` on a keyed cycle through all numbers; never ``x`` itself."""
        return self._permute((self._permute(x, size, label, False) + 1) % size, size, label, True)

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of an entity. Values that break the kind's form are passed over on the cycle."""
        if kind == "name" and not NAME_PART.fullmatch(text):
            return NAME_PART.sub(lambda m: self.replace(kind, m[0]), text)
        if kind in ("card", "iban") and (" " in text or "-" in text):
            # However a number is grouped, it is the same number.
            new = iter(self.replace(kind, text.replace(" ", "").replace("-", "")))
            return "".join(c if c in " -" else next(new) for c in text)
        if len(text) > PIECE:
            return "".join(self.replace(kind, text[i:i + PIECE]) for i in range(0, len(text), PIECE))
        if (kind, text) in self.made:
            return self.made[kind, text]
        form = [] if kind == "ip" else form_of(kind, text)
        size, read = 2**32 if kind == "ip" else 1, 0
        if kind == "ip":
            read = int.from_bytes(bytes(map(int, text.split("."))), "big")
        for group, c in zip(form, text, strict=False):
            size, read = size * len(group), read * len(group) + group.index(c)

        def write(x: int) -> str:
            if kind == "ip":
                return ".".join(map(str, x.to_bytes(4, "big")))
            out = []
            for group in reversed(form):
                x, at = divmod(x, len(group))
                out.append(group[at])
            return "".join(reversed(out))

        # A hash of the form: each form has a cycle of its own.
        label = blake2b(f"{kind}:{'|'.join(form)}".encode(), digest_size=16).digest()
        checked = kind == "card" and luhn(text)
        x, out = self._next(read, size, label), ""
        while x != read:
            out = write(x)
            if not (checked and not luhn(out)):
                break
            x = self._next(x, size, label)
        if len(self.made) >= 100_000:
            self.made.clear()
        self.made[kind, text] = out = out or text
        return out

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and the kind and place of each in the new text."""
        # Every entity holds one of these; most texts hold none.
        if not any(c in text for c in "@=:0123456789") and not any(t in text for t in TITLES):
            return text, []
        parts, found, at, size = [], [], 0, 0
        for start, end, kind in entities_of(text):
            new = self.replace(kind, text[start:end])
            if new == text[start:end]:
                continue
            parts += [text[at:start], new]
            size += start - at + len(new)
            found.append({"kind": kind, "start": size - len(new), "length": len(new)})
            at = end
        return "".join([*parts, text[at:]]), found


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite every text: ``doc_id``, ``text`` and ``entities``.

    ``entities`` lists kind, start and length of each surrogate. Texts without
    personal data come back unchanged, null texts as null. Null and repeated ids
    are rows like others.
    """
    surrogates = Surrogates(key)

    def run(ids: list, texts: list) -> list:
        made = [(None, []) if t is None else surrogates.rewrite(t) for t in texts]
        return [ids, [t for t, _ in made], [e for _, e in made]]

    return map_rows(docs.select("doc_id", "text"), "doc_id long, text string, entities array<struct<kind:string,start:int,length:int>>", run)


def private_text(key: bytes, text: Column | str = "text") -> Column:
    """A text with surrogates for personal data; null stays null."""
    surrogates = Surrogates(key)

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series) -> pd.Series:
        return pd.Series([surrogates.rewrite(t)[0] if isinstance(t, str) else None for t in texts], dtype=object)

    return rewrite(F.col(text) if isinstance(text, str) else text)

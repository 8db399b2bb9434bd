"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby change their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short

#: Kinds in the order in which they are listed. The first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "account", "secret")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z.-])[0-9]{8,12}(?![0-9A-Za-z.-])")
SECRET = re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{16,}+={0,2}|-----BEGIN [A-Z ]*PRIVATE KEY-----")

#: Score of a proposed span, what a word of its list nearby adds, and those words.
CONTEXT = {
    "iban": (0.9, 0.1, ("iban", "account", "konto", "bank")),
    "national_id": (0.3, 0.5, ("ssn", "social security", "national id", "tax id")),
    "account": (0.1, 0.5, ("account", "konto", "cuenta", "compte", "passport", "reisepass", "pasaporte", "passeport")),
    "secret": (0.1, 0.5, ("token", "secret", "password", "passwort", "api key", "api_key", "apikey", "access key", "private key", "contraseña", "mot de passe")),
}
AGAINST = ("order", "invoice", "isbn", "article", "bestellung", "pedido", "commande")  #: take 0.4 from a score
NEAR = 40            #: characters before a span in which context counts
ACCEPTED = 0.5       #: lowest score of a reported span


def luhn(digits: str) -> bool:
    """Luhn checksum: every second digit from the right is doubled and its digits are added."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(code: str) -> bool:
    """ISO 7064 checksum of account numbers: letters count from 10, and the remainder is 1."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def is_random(code: str) -> bool:
    """Letters and digits mixed as in a generated key: each stands beside the other at least three times."""
    digit = [c.isdigit() for c in code]
    return code.startswith("-") or sum(a != b for a, b in zip(digit, digit[1:])) >= 3


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap. Each ``@`` is looked at once, so long runs of letters cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", at + 1)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span whose pattern and checksum hold."""
    for a, b in emails(text):
        yield "email", a, b, 1.0
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            yield "ip", *m.span(), 1.0
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(digits := digits_of(m.group())) <= 19 and luhn(digits):
            yield "card", *m.span(), 1.0
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m.group())) <= 15:
                yield "phone", *m.span(), 1.0
    for kind, pattern, confirmed in (("iban", IBAN, mod97), ("national_id", NATIONAL_ID, None), ("account", ACCOUNT, None),
                                     ("secret", SECRET, is_random)):
        score, support, words = CONTEXT[kind]
        for m in pattern.finditer(text):
            if confirmed is None or confirmed(m.group()):
                near = text[max(0, m.start() - NEAR):m.end() if kind == "secret" else m.start()].lower()
                yield kind, *m.span(), score + support * any(w in near for w in words) - 0.4 * any(w in near for w in AGAINST)


def find_personal_data(docs: DataFrame, text: str = "text") -> Column:
    """Array column of spans (kind, start, end, score) in every whole text, by kind and then by place.

    Offsets are code points, ``end`` exclusive. E-mail addresses, IP addresses, card and phone numbers need a valid
    form only. Account numbers must pass mod-97; weaker patterns, such as those of keys and tokens, are reported only if a word nearby supports them.
    Spans of different kinds may overlap. Null and empty texts have none.
    """
    keep_batches_short(docs.sparkSession)

    def spans(text: str | None) -> list[dict]:
        found = [x for x in proposals(text or "") if x[3] >= ACCEPTED]
        return [dict(zip(("kind", "start", "end", "score"), x)) for x in sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(t) for t in texts], dtype=object)
    return found(F.col(text))

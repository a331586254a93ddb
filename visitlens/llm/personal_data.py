"""Find personal data by anchors that local parsers expand to whole entities.

One Aho-Corasick pass over a text finds at-signs, digits, plus signs, URL schemes and words that
announce an account number. A parser for each kind of anchor reads outwards from it, sets the
entity's boundaries and validates it. Text without anchors is never parsed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "address", "account")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: a URL that names a user or a host by number: scheme, optional user part, host
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?")
#: what may stand between a cue word and its number
_LEAD = re.compile(r"(?:\s*(?:(?i:number)|[Nn][or]\.?|N[OR](?![A-Z0-9])\.?|#))?\s*[:=#]?\s*")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: characters of an IBAN by country; elsewhere the check digits alone decide
_IBAN_LENGTHS = {country: int(n) for n, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:PT 26:IS,TR 27:FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HU,LB,PL 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC").split()) for country in countries.split(",")}
_ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,19}(?![A-Za-z0-9])")
#: letters and digits, three digits at least
_PASSPORT = re.compile(r"(?=(?:[A-Za-z]{0,9}[0-9]){3})[A-Za-z0-9]{6,12}(?![A-Za-z0-9])|[A-Z]{1,3} [0-9]{5,9}(?![A-Za-z0-9])")
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgres://", "mysql://")
CUES = ("account", "iban", "passport", "ssn", "konto", "compte", "cuenta")


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("scheme", SCHEMES),
                        ("cue", [f(x) for x in CUES if x != "passport" for f in (str.lower, str.title, str.upper)]),
                        ("passport", ("passport", "Passport", "PASSPORT"))):
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    twice = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _account(text: str, at: int, kind: str) -> tuple[int, int] | None:
    """The number that a cue word ending before ``at`` announces."""
    at = _LEAD.match(text, at).end()
    if m := _IBAN.match(text, at):
        # words in capitals may follow: the longest part that ends a word and is valid
        for end in range(m.end(), at + 14, -1):
            size = len(text[at:end].replace(" ", ""))
            if (text[end - 1] != " " and not text[end:end + 1].isalnum()
                    and size == _IBAN_LENGTHS.get(text[at:at + 2], size) and _iban(text[at:end])):
                return at, end
    m = _ACCOUNT.match(text, at) or (_PASSPORT.match(text, at) if kind == "passport" else None)
    return m and m.span()


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, index in KINDS, end)`` in code points, sorted.

    Email addresses, IP addresses, card and phone numbers are leftmost and do not overlap
    within their kind. A candidate that fails validation is dropped and not tried again from a
    later start. ``address`` is a URL's login and host, ``account`` a number after a cue word,
    an IBAN by its check digits, a passport number with or without letters; accounts only where no other kind has found
    anything, logins unless a span of another kind covers them.
    """
    spans, later = [], []
    email_end = ip_end = card_end = phone_end = 0
    for last, kind in _anchors().iter(text):
        if kind == "0":
            if last >= ip_end:
                if m := _IP.match(text, last):
                    ip_end = m.end()
                    if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
                        spans.append((last, 1, ip_end))
                else:  # another start in the same digits fails alike
                    ip_end = _DIGITS.match(text, last).end()
            if last >= card_end:
                if m := _CARD.match(text, last):
                    card_end = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        spans.append((last, 2, card_end))
                else:
                    card_end = last + 1
        elif kind == "@":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last)):
                email_end = m.end()
                spans.append((start, 0, email_end))
        elif kind == "+":
            if last >= phone_end and (m := _PHONE.match(text, last)):
                phone_end = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((last, 3, phone_end))
        else:
            later.append((last + 1, kind))
    spans.sort()
    starts = [a for a, _, _ in spans]
    ends = [0, *accumulate((b for _, _, b in spans), max)]
    added, reach = [], 0
    for at, kind in later:
        if kind == "scheme":
            m = _LOGIN.match(text, at)
            span = m and m.span()
        else:
            span = _account(text, at, kind)
        if span:
            start, end = span
            # later anchors have later starts, so the farthest end tells whether a span is in the way
            if kind == "scheme":  # a login reaches beyond the email address that its end looks like
                free = max(reach, ends[bisect_right(starts, start)]) < end
            else:
                free = max(reach, ends[bisect_left(starts, end)]) <= start
            if free:
                added.append((start, 4 if kind == "scheme" else 5, end))
                reach = max(reach, end)
    return sorted(spans + added)


def _report(batches):
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    for batch in slices(batches):
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            spans = find_personal_data(text or "")
            listed = [(k, f"{KINDS[k]}:{a}:{b}") for a, k, b in spans]
            kinds = [k for k, _ in listed]
            rows.append((doc, *(kinds.count(k) for k in range(len(KINDS))),
                         hashlib.sha256(",".join(x for k, x in listed if k < 4).encode()).hexdigest(),
                         ",".join(x for _, x in listed)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.string()] * 2)], names)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the number of spans of each kind, a digest of the email, IP, card
    and phone spans and the list of all spans as ``kind:start:end``, ends exclusive.

    One row per input row. A null text counts as empty; very long texts are read whole, in
    time that grows with their length; other columns are ignored.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _report, f"doc_id long, {counts}, base_sha256 string, spans string")

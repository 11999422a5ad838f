"""Personal data in texts, found by expanding from anchors.

One Aho-Corasick pass finds the characters and cue words that personal data can't do
without: at-signs, plus signs, digits, ``://``, names of credentials and words for accounts. From each anchor
a small parser finds the boundaries and checks the value. Texts without anchors, which
are most, cost only that pass.
"""

from __future__ import annotations

import functools
import hashlib
import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import read_table

#: In the order in which spans are listed; the last three are found beside the basic four.
KINDS = ("email", "ip", "card", "phone", "login", "secret", "account")
BASIC = KINDS[:4]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A user name and password in an address, up to the at-sign.
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
#: What follows the name of a credential: an assignment of 16 or more letters and digits.
SECRET = re.compile(r"""["']?\s?[=:]\s?["']?((?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,})""")
#: What follows a word for an account: an international number in groups, or six or more digits.
IBAN = re.compile(r"(?:[\s:=#]|is)*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?i)\s?(?:no\b|nr\b|number|#)[\s.:=#]*([0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])")
CREDENTIALS = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark, kind in {"@": "email", "+": "phone", "://": "login", **dict.fromkeys("0123456789", "digit")}.items():
        found.add_word(mark, kind)
    for kind, names in {"secret": CREDENTIALS, "account": ("iban", "account", "acct")}.items():
        for name in names:
            for written in (name, name.upper(), name.capitalize()):
                found.add_word(written, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(number: str) -> bool:
    """Whether an international account number has the right check digits: with its start moved to the end and letters as numbers, it leaves 1 when divided by 97."""
    number = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind and start, in code points.

    Per kind, spans don't overlap and the leftmost is taken; a span that turns out not to
    be valid (an address part over 255, a wrong check digit) still uses up its characters.
    """
    spans: list[tuple[str, int, int]] = []
    end = dict.fromkeys((*KINDS, "run"), 0)

    def take(kind: str, match: re.Match | None, start: int, valid=lambda value: True, group: int = 0) -> None:
        if match:
            end[kind] = match.end(group)
            if valid(text[start : match.end(group)]):
                spans.append((kind, start, match.end(group)))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= end["card"]:
                take("card", CARD.match(text, at), at, lambda v: 16 <= len(d := re.sub("[ -]", "", v)) <= 19 and luhn(d))
            if at >= max(end["ip"], end["run"]):
                take("ip", IP.match(text, at), at, lambda v: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in v.split(".")))
                end["run"] = DIGITS.match(text, at).end()
        elif anchor == "email" and at >= end["email"]:
            start = at
            while start > end["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                take("email", DOMAIN.match(text, at), start)
        elif anchor == "phone" and at >= end["phone"]:
            take("phone", PHONE.match(text, at), at, lambda v: 8 <= sum(map(str.isdigit, v)) <= 15)
        elif anchor == "login" and (match := LOGIN.match(text, at - 2)):
            take("login", match, match.start(1), group=1)
        elif anchor == "secret" and at >= end["secret"] and (match := SECRET.match(text, at + 1)):
            take("secret", match, match.start(1), group=1)
        elif anchor == "account" and at >= end["account"]:
            if match := ACCOUNT.match(text, at + 1):
                take("account", match, match.start(1), group=1)
            elif match := IBAN.match(text, at + 1):
                number = match[1]
                while " " in number and not iban(number):  # a word in capitals can follow
                    number = number.rpartition(" ")[0]
                if iban(number):
                    end["account"] = match.start(1) + len(number)
                    spans.append(("account", match.start(1), end["account"]))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind, like ``<email>``.

    Where spans overlap, the one that starts first covers them all.
    """
    if not text:
        return text
    parts, done = [], 0
    for kind, start, stop in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, stop)
    return "".join(parts) + text[done:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``, and ``n_chars`` to match. Null texts stay null."""
    redacted = F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")
    return docs.withColumn("text", redacted("text")).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document; a null text has none."""
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find(text or "")
            written = lambda kinds: ",".join(f"{k}:{a}:{b}" for k, a, b in spans if k in kinds)
            rows.append([*(sum(s[0] == k for s in spans) for k in BASIC),
                         hashlib.sha256(written(BASIC).encode()).hexdigest(), written(KINDS)])
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    found = F.pandas_udf(digest, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    return read_table(spark, root, "documents").select("doc_id", found("text").alias("found")).select("doc_id", "found.*")

"""Replacing personal data in texts by made-up data of the same kind.

E-mail addresses, phone numbers, card and account numbers, IP addresses, secrets and titled names
are found by their form. Each gets a surrogate that is drawn from a keyed hash of its normal form,
so a value has the same surrogate wherever and however it is written: formats, check digits,
scripts and a name's gender are kept. Surrogates must not meet: all different values of the corpus
are compared with all surrogates, and a value whose surrogate is taken, or is itself somebody's
data, draws again. Only those few second draws travel back to the texts.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import materialize, read_table, without_columns

#: Texts with second draws are broadcast up to this number and shuffled beyond it.
BROADCAST_TEXTS = 50_000

#: Draws of a value that keep its length. Each further one is longer, so surrogates never run out.
DRAWS_OF_SAME_LENGTH = 4

#: Titles before a name, by the gender they tell.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m",
          "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sra": "f", "Господин": "m", "Госпожа": "f"}

#: Consonants, vowels and endings of surnames that stand in for others, by script and gender.
SURNAMES = {("latin", "m"): ("bdfgklmnprstv", "aeiou", "mar"), ("latin", "f"): ("bdfgklmnprstv", "aeiou", "mar"),
            ("cyrillic", "m"): ("бвгдзклмнпрст", "аеиоу", "ров"), ("cyrillic", "f"): ("бвгдзклмнпрст", "аеиоу", "рова")}
#: Endings of given names that stand in for others, by script and gender.
GIVEN_ENDINGS = {("latin", "m"): ("n", "s", "rd", "l", "k", "x"), ("latin", "f"): ("na", "lia", "ra", "sa", "tta", "da"),
                 ("cyrillic", "m"): ("н", "с", "рд", "л", "к", "м"), ("cyrillic", "f"): ("на", "лия", "ра", "са", "тта", "да")}
#: Given names of two syllables and an ending. Second draws have more syllables.
GIVEN_NAMES = {of: tuple((a + b + c + d + ending).capitalize() for a, b, c, d in product(*SURNAMES[of][:2] * 2)
                         for ending in endings) for of, endings in GIVEN_ENDINGS.items()}

_DIGIT = re.compile(r"[0-9]")
#: Begins only where its characters begin, or where an address before it ends: trying each of them
#: would take the square of a long run's length.
_EMAIL = regex.compile(r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
#: Blank form fields and ruled lines hold no letter or digit, so they are no secrets.
_SECRET = re.compile(r"""(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[:=]\s*["']?((?=[+/=_-]*[^\W_])[\w+/=-]{8,})""")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.ASCII)
_GAP = r"[ .\xa0\u202f-]"
_ABROAD = rf"(?:\+|00)\d{{1,3}}{_GAP}?(?:\(0\){_GAP}?)?"
#: Phone numbers whose last digits stand in pairs, as in France and Spain.
_PAIRS = (rf"(?<!\d-)(?:(?:{_ABROAD}[1-9]|0[1-9])(?P<a>{_GAP})\d\d(?:(?P=a)\d\d){{3}}"
          rf"|(?:{_ABROAD}\d{{2,3}}|0\d{{2,3}}|[6-9]\d\d)(?P<b>{_GAP})\d\d(?:(?P=b)\d\d){{2}}"
          rf"|(?:{_ABROAD}\d{{1,3}}|0[1-9]\d?|[89]\d)(?P<c>{_GAP})\d{{3}}(?:(?P=c)\d\d){{2}})(?!\w)")
#: Numbers in groups of thousands. Spanish phone numbers can look the same.
_THOUSANDS = r"[1-9]\d{0,2}(?P<d>[ .\xa0\u202f])\d{3}(?:(?P=d)\d{3})+(?!\w)"
_SPANISH = re.compile(r"[6-9]\d\d \d{3} \d{3}")
_MONEY_BEFORE, _MONEY_AFTER = re.compile(r"[€$£]\s?$"), re.compile(r"\s?(?:[€$£%]|euros?\b)")
#: Words before a number that make it a phone number, however it is grouped.
_PHONE_WORD = re.compile(r"(?i)\b(?:t[eé]l(?:[eé]fono|[eé]phone|efon)?|phone|mobile?|m[oó]vil|portable|handy|fax|whatsapp"
                         r"|ll[aá]m\w* al|appel\w* (?:au|le)|телефон|тел)\b\W{0,4}$")
#: A country code, set apart or not, with what follows it up to the number itself.
_COUNTRY = re.compile(rf"(?:\+|00)(?:(\d{{1,3}})(?=\D)|(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{{3}}))"
                      rf"{_GAP}?(?:\(0\))?")
_NUMBER = re.compile(
    r"(?<!\w)(?<!\d\.)(?:(?P<ip>(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{1,7}(?!\w))"
    rf"|(?P<pairs>{_PAIRS})|(?P<thousands>{_THOUSANDS})"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)))", re.ASCII)
_NAMED = re.compile(rf"\b({'|'.join(TITLES)})\b\.?\s+([^\W\d_]+)(?:[ ]([^\W\d_]+))?")


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    #: What all ways to write the value have in common.
    normal: str


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _phone_parts(raw: str) -> tuple[str, str, str]:
    """What stays as it is written, the country code and the number. French and Spanish numbers are
    known by their form if they have no country code."""
    if m := _COUNTRY.match(raw):
        return m[0], m[1] or m[2], _digits(raw[m.end():])
    digits = _digits(raw)
    if re.fullmatch(rf"0[1-9](?:{_GAP}?\d\d){{4}}", raw):
        return "0", "33", digits[1:]
    return "", "34" if len(digits) == 9 and digits[0] in "6789" else "", digits


def _is_phone(m: re.Match) -> bool:
    """Whether a match of a phone number's form is one, by what stands around it if need be."""
    if m["pairs"] or m["phone"] and not m[0].isdigit():
        return True
    before = m.string[max(0, m.start() - 24):m.start()]
    if _PHONE_WORD.search(before):
        return True
    return bool(_SPANISH.fullmatch(m[0]) and not _MONEY_BEFORE.search(before) and not _MONEY_AFTER.match(m.string, m.end()))


def _account_remainder(account: str) -> int:
    """An IBAN's remainder by 97, 1 for valid ones."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _accounts(text: str) -> list[Mention]:
    """IBANs with valid check digits; a word after one can look like its last group."""
    found = []
    for m in _IBAN.finditer(text):
        raw = m[0]
        while raw and _account_remainder(raw.replace(" ", "")) != 1:
            raw = raw.rpartition(" ")[0]
        if len(raw.replace(" ", "")) >= 15:
            found.append(Mention(m.start(), m.start() + len(raw), "iban", raw.replace(" ", "")))
    return found


def _names(text: str) -> list[Mention]:
    """Titled names, and the same names without a title elsewhere in the text."""
    kinds = {}
    for m in _NAMED.finditer(text):
        gender = TITLES[m[1]]
        names = [n for n in m.groups()[1:] if n and n[0].isupper()]
        if names and names[0] == m[2]:
            if len(names) == 2:
                kinds.setdefault(names[0], f"given-{gender}")
            kinds[names[-1]] = f"surname-{gender}"
    if not kinds:
        return []
    every = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})\b")
    return [Mention(*m.span(), kinds[m[0]], m[0]) for m in every.finditer(text)]


def find_personal_data(text: str | None) -> list[Mention]:
    """Mentions in order, none overlapping another."""
    found = []
    if not text:
        return found
    if "@" in text:
        found += [Mention(*m.span(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if "=" in text or ":" in text:
        found += [Mention(*m.span(1), "secret", m[1]) for m in _SECRET.finditer(text)]
    if _DIGIT.search(text):
        found += _accounts(text)
        for m in _NUMBER.finditer(text):
            digits = _digits(m[0])
            if m["ip"]:
                if all(int(part) < 256 for part in m[0].split(".")):
                    found.append(Mention(*m.span(), "ip", m[0]))
            elif m["card"]:
                found.append(Mention(*m.span(), "card", digits))
            elif _is_phone(m):
                _, country, number = _phone_parts(m[0])
                found.append(Mention(*m.span(), "phone", f"{country}-{number}"))
    if any(title in text for title in TITLES):
        found += _names(text)
    kept, end = [], 0
    for mention in sorted(found, key=lambda m: (m.start, -m.end)):
        if mention.start >= end:
            kept.append(mention)
            end = mention.end
    return kept


def drawn_as(kind: str, normal: str) -> str:
    """The kind that a value's surrogate is drawn for: Latin surnames are the same for all genders."""
    return "surname-m" if kind == "surname-f" and _script(normal) == "latin" else kind


def _check_sum(digits: str) -> int:
    """Luhn's sum modulo 10, 0 for valid card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def draw_surrogate(kind: str, normal: str, secret: str, attempt: int = 0) -> str:
    """The normal form of the value's surrogate."""
    kind = drawn_as(kind, normal)
    seed = hashlib.blake2b(f"{kind}\0{normal}\0{attempt}".encode("utf-8", "surrogatepass"),
                           key=hashlib.sha256(secret.encode()).digest()).digest()
    rng = random.Random(int.from_bytes(seed))
    longer = max(0, attempt + 1 - DRAWS_OF_SAME_LENGTH)

    def like(text: str) -> str:
        hexadecimal = not set(text.lower()) - set("0123456789abcdef")
        letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
        pick = lambda c: (rng.choice("0123456789") if c.isnumeric() else c if not c.isalpha()
                          else rng.choice(letters).upper() if c.isupper() else rng.choice(letters))
        return "".join(map(pick, text))

    if kind == "email":
        local, _, domain = normal.partition("@")
        return f"{like(local)}@{like(domain.split('.')[0])}{rng.randrange(10**6)}.example.{rng.choice(('com', 'net', 'org'))}"
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4))
    if kind == "card":
        digits = like(normal + "0" * longer)[:-1]
        return next(digits + d for d in "0123456789"
                    if (_check_sum(digits + d) == 0) == (_check_sum(normal) == 0))
    if kind == "phone":
        country, _, rest = normal.partition("-")
        # The first digit tells mobile numbers and areas, and national numbers by their form.
        kept = 1 if country in ("", "33", "34") else 0
        return f"{country}-{rest[:kept]}{like(rest[kept:] + '0' * longer)}"
    if kind == "iban":
        account = f"{normal[:2]}00{like(normal[4:])}"
        return f"{account[:2]}{98 - _account_remainder(account):02}{account[4:]}"
    if kind == "secret":
        return like(normal + "a" * longer)
    part, gender = kind.split("-")
    script = _script(normal)
    consonants, vowels, ending = SURNAMES[script, gender]
    syllables = lambda n: "".join(rng.choice(consonants) + rng.choice(vowels) for _ in range(n))
    if part == "given":
        return (syllables(attempt) + rng.choice(GIVEN_NAMES[script, gender])).capitalize()
    return syllables(4 + attempt).capitalize() + ending


def _written(raw: str, kind: str, surrogate: str) -> str:
    """The surrogate in the format of what it replaces."""
    if kind not in ("card", "phone", "iban"):
        return surrogate
    kept = _phone_parts(raw)[0] if kind == "phone" else ""
    signs = iter(surrogate.rpartition("-")[2])
    return kept + "".join(next(signs) if c.isalnum() else c for c in raw[len(kept):]) + "".join(signs)


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The documents with surrogates in their texts, and ``n_replaced`` with their number.

    Who knows ``secret`` can link surrogates to values, so keep it as safe as the texts. Texts that
    are null, empty or without personal data stay as they are. Rows that repeat a text get the same
    one. Different values stay different, and no surrogate is a value of the corpus; a name's surrogate
    is nobody's given name or surname. An input column ``n_replaced`` is replaced.
    """
    @F.pandas_udf("array<struct<kind: string, normal: string>>")
    def mentions(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "normal": n} for k, n in
                           {(drawn_as(m.kind, m.normal), m.normal) for m in find_personal_data(t)}]
                          for t in texts], dtype=object)

    @F.pandas_udf("string")
    def draw(kinds: pd.Series, normals: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([draw_surrogate(k, n, secret, a) for k, n, a in zip(kinds, normals, attempts)], dtype=object)

    @F.pandas_udf("text string, n_replaced long")
    def rewrite(texts: pd.Series, again: pd.Series) -> pd.DataFrame:
        rows = []
        for t, redrawn in zip(texts, again):
            attempts = {(r["kind"], r["normal"]): r["attempt"] for r in redrawn} if redrawn is not None else {}
            found, parts, at = find_personal_data(t), [], 0
            for m in found:
                attempt = attempts.get((drawn_as(m.kind, m.normal), m.normal), 0)
                surrogate = draw_surrogate(m.kind, m.normal, secret, attempt)
                parts += [t[at:m.start], _written(t[m.start:m.end], m.kind, surrogate)]
                at = m.end
            rows.append((("".join([*parts, t[at:]]) if found else t), len(found)))
        return pd.DataFrame(rows, columns=["text", "n_replaced"]).astype({"text": object, "n_replaced": "int64"})

    named = docs.select(F.xxhash64(text).alias("print"), F.explode(mentions(F.col(text))).alias("m")).select(
        "print", "m.*")
    named = materialize(named.distinct())
    values = named.select("kind", "normal").distinct().withColumn("attempt", F.lit(0))
    drawn = materialize(values.withColumn("surrogate", draw("kind", "normal", "attempt")))
    # Names of all kinds are compared with each other, other values with their own kind.
    space = F.expr("IF(kind RLIKE '^(given|surname)-', 'name', kind)").alias("space")
    while True:
        placed = drawn.select("kind", "normal", "surrogate", space)
        taken = placed.groupBy("space", "surrogate").agg(
            F.min(F.struct("kind", "normal")).alias("owner"), F.count(F.lit(1)).alias("n"))
        real = placed.select("space", F.col("normal").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clashes = materialize(placed.join(taken, ["space", "surrogate"]).join(real, ["space", "surrogate"], "left").where(
            "real OR (n > 1 AND struct(kind, normal) <> owner)").select("kind", "normal"))
        if clashes.isEmpty():
            break
        clash = F.col("clash").isNotNull()
        drawn = drawn.join(clashes.withColumn("clash", F.lit(1)), ["kind", "normal"], "left").select(
            "kind", "normal", (F.col("attempt") + F.when(clash, 1).otherwise(0)).alias("attempt"))
        drawn = materialize(drawn.withColumn("surrogate", draw("kind", "normal", "attempt")))
    redrawn = materialize(named.join(drawn.where("attempt > 0"), ["kind", "normal"]).groupBy("print").agg(
        F.collect_list(F.struct("kind", "normal", "attempt")).alias("again")))
    if redrawn.count() <= BROADCAST_TEXTS:
        redrawn = F.broadcast(redrawn)
    own = without_columns(docs, "n_replaced")
    # The row travels as one column, so that names made here can't clash with its own.
    whole = own.select(F.struct("*").alias("row"), F.xxhash64(text).alias("print"))
    new = whole.join(redrawn, "print", "left").withColumn("rewritten", rewrite(F.col(f"row.`{text}`"), F.col("again")))
    return new.select(*[F.col("rewritten.text" if c == text else f"row.`{c}`").alias(c) for c in own.columns],
                      "rewritten.n_replaced")


def documents_without_personal_data(spark: SparkSession, data_dir: str, secret: str = "example secret") -> DataFrame:
    """Every document with its personal data replaced, and how many mentions were."""
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), secret)

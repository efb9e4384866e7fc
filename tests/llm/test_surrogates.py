"""All personal data in these tests is made up."""

import re
import time

import pytest

from docgraph.llm import surrogates as S

TEXTS = [
    "Write to anna.b12@mail7.example.com or ANNA.B12@mail7.example.com, not to bob@x.example.org.",
    "Call +1 (017) 555-7713 or +1 017 555 7713 from 97.51.17.173.",
    "Card 4539 1488 0343 6467, account 9807915762804490###, two: 7536784127813050 4845168114407329 1.2.3.4",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"### and api_key: Ab-99xyzw!',
    "Mr. John Smith met Mrs Jane Smith. Later Smith and Jane left; smiths stay. Госпожа Анна Петрова.",
    "Version 2.0 costs 1,234.50 since 2020-01-15; call 12345678 items, a@b, 1.2.3.4.5, 300.1.1.1.",
]


def run(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3, "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_Replaced string, print int, again int, rewritten int, `a.b` string")
    got = S.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert all((r["print"], r["again"], r["rewritten"], r["a.b"]) == (1, 2, 3, "y") for r in got)
    return [r["text"] for r in got], [r["n_replaced"] for r in got]


def test_mentions_are_found_and_clean_text_is_left_alone():
    kinds = [[m.kind for m in S.find_personal_data(t)] for t in TEXTS]
    assert kinds == [["email"] * 3, ["phone", "phone", "ip"], ["card"] * 4 + ["ip"], ["secret", "secret"],
                     ["given-m", "surname-f", "given-f", "surname-f", "surname-f", "given-f", "given-f", "surname-f"], []]


def test_surrogates_keep_kind_format_and_coreference(spark):
    new, counts = run(spark, TEXTS)
    for old, text, n in zip(TEXTS, new, counts):
        found = S.find_personal_data(old)
        assert n == len(found)
        for m in found:
            assert not re.search(rf"\b{re.escape(old[m.start:m.end])}\b", text)
        assert [m.kind for m in S.find_personal_data(text)] == [m.kind for m in found]
    first, second, _ = re.findall(r"\S+@\S+\w", new[0])
    assert first == second and new[0].startswith("Write to ")
    phones = re.match(r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or \+1 (\d+) (\d+) (\d+) from", new[1]).groups()
    assert phones[:3] == phones[3:]
    card = re.match(r"Card (\d{4} \d{4} \d{4} \d{4}), account \d{16}###", new[2])[1]
    assert S._check_sum(S._digits(card)) == 0
    assert re.match(r'token = "[0-9a-f]{40}"### and api_key: [A-Z][a-z]-\d\d[a-z]{4}!', new[3])
    names = re.match(r"Mr\. (\w+) (\w+) met Mrs (\w+) (\w+)\. Later (\w+) and (\w+) left; smiths stay\.", new[4]).groups()
    assert names[0] in S.GIVEN_NAMES["latin", "m"] and names[2] == names[5] in S.GIVEN_NAMES["latin", "f"]
    assert names[1] == names[3] == names[4]
    assert new[5] == TEXTS[5]


def test_different_values_stay_different(spark):
    addresses = [f"10.0.0.{i}" for i in range(40)]
    mail = [f"{c}{d}@a.example.com" for c in "abcdefgh" for d in range(9)]
    new, _ = run(spark, [" ".join([*addresses, *mail]), *addresses])
    drawn = new[0].split(" ")
    assert len(set(drawn)) == 112 and not set(drawn) & {*addresses, *mail}
    assert new[1:] == drawn[:40]


@pytest.mark.parametrize("limit", [0, 50_000])
def test_second_draws_reach_their_texts(spark, monkeypatch, limit):
    """A value whose first surrogate is somebody's number draws again, in every text."""
    monkeypatch.setattr(S, "BROADCAST_TEXTS", limit)
    numbers = [f"+{c} ({a}) 100-0000" for c in range(1, 3) for a in range(10, 99)]
    first = {n: S._written(n, "phone", S.draw_surrogate("phone", S.find_personal_data(n)[0].normal, "key")) for n in numbers}
    clashing = next(iter(first.values()))
    new, _ = run(spark, [*numbers, clashing, f"x {numbers[0]} y"])
    assert new[0] != clashing and new[-1] == f"x {new[0]} y"
    assert len(set(new[:-1])) == len(new) - 1


@pytest.mark.parametrize("text", [
    "06 12 34 56 78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "06.12.34.56.78", "+33612345678",
    "Tél. : 0612345678", "612 34 56 78", "612 345 678", "+34 612 345 678", "91 123 45 67", "Tel. 12 345 678"])
def test_phone_forms(text):
    mention, = S.find_personal_data(f"{text}, ok")
    raw = text[mention.start:mention.end]
    new = S._written(raw, "phone", S.draw_surrogate("phone", mention.normal, "key"))
    assert mention.kind == "phone" and len(S._digits(raw)) == len(S._digits(text)) == len(S._digits(new)) and new != raw
    if "6 12" in text or "612345678" in text:
        assert mention.normal == "33-612345678"
    assert [m.kind for m in S.find_personal_data(text.replace(raw, new))] == ["phone"]


@pytest.mark.parametrize("text", ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332"])
def test_account_numbers_keep_valid_check_digits(text):
    mention, = S.find_personal_data(f"to {text} BANK")
    new = S._written(text, "iban", S.draw_surrogate("iban", mention.normal, "key"))
    assert mention[:3] == (3, 3 + len(text), "iban") and new != text and new[:2] == text[:2]
    assert [m.kind for m in S.find_personal_data(new)] == ["iban"] and len(new) == len(text)


def test_other_grouped_numbers_are_left_alone():
    for text in ("12 345 678", "12.345.678", "1 234 567 890", "612.345.678,50", "612 345 678 €", "12\u202f345\u202f678",
                 "2020-06-12-10-20-30", "06.12.2020", "07 12 34 41", "0612345678", "DE88370400440532013000"):
        assert S.find_personal_data(f"In {text} x") == [], text


def test_persons_stay_apart_and_keep_their_surname(spark):
    given = [f"{a}{b}{c}" for a in "BDFGK" for b in "aeiou" for c in ("ck", "rt", "lf")]
    new, _ = run(spark, [*(f"Mr {g} Smith" for g in given), "Mrs Smith", "Mrs Ann Smith"])
    names = {t.split()[1] for t in new[:len(given)]}
    assert len(names) == len(given) and not names & set(given)
    assert len({t.split()[-1] for t in new}) == 1


def test_blank_fields_are_no_secrets(spark):
    blank = ["Password: ________", "api_key=--------", "Token:\n----------\nnext"]
    assert run(spark, blank) == (blank, [0, 0, 0])


def test_values_with_few_surrogates_get_longer_ones(spark):
    """More secrets than there are with one digit between signs."""
    texts = [f"password: {d}_______" for d in range(10)]
    new, counts = run(spark, texts)
    assert counts == [1] * 10 and len({*new, *texts}) == 20


def test_long_runs_take_time_in_proportion():
    for run in ("x" * 1_000_000, "a@b." * 250_000, "1" * 1_000_000):
        started = time.perf_counter()
        found = S.find_personal_data(f"{run} to x@y.example.com")
        assert [m.normal for m in found] == ["x@y.example.com"] and time.perf_counter() - started < 5
    joined = S.find_personal_data("a@b.example.com_c@d.example.com-e@f.example.org")
    assert [m.normal for m in joined] == ["a@b.example.com", "_c@d.example.com", "-e@f.example.org"]


def test_odd_rows(spark):
    texts = [None, "", "no data", "a" * 50000 + " x@y.example.com " + "b" * 50000, "x@y.example.com", "x@y.example.com"]
    new, counts = run(spark, texts)
    assert new[:3] == texts[:3] and counts == [0, 0, 0, 1, 1, 1]
    assert new[4] == new[5] and new[4] in new[3]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.replace_personal_data(docs, "key").count() == 0

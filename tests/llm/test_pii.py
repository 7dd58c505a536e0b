"""Tests for PII pseudonymization. All names, addresses and numbers here are synthetic."""

import ipaddress
import re

import pytest

from feeledger.llm.pii import (
    given_name_surrogates,
    pseudonymize_pii,
    generate_surrogates,
)
from feeledger.llm.pii_entities import GIVEN_NAMES
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    generate_text,
    create_dirty_documents,
)

LONG_TEXT = generate_text(0, 100_000)
CLEAN_TEXTS = [
    None,
    "",
    "Version 2.0.1.4.7 of 2024-01-31 costs 3.14159265358979, says Maria.",
    "x" * 200_000,
]
TEXTS = [
    "jo.ann7@mail.example.com | JO.ANN7@MAIL.EXAMPLE.COM | jo.ann8@mail.example.com",
    "+1 (017) 555-7713 | 017-555-7713 | +33 1 23 45 67 89",
    "4111 1111 1111 1111 | 4111111111111111 | 078-05-1120 | 10.0.0.1 | DE89 3704 0044 0532 0130 00",
    "Anna Keller met Mr. Okafor and John Keller. Okafor thanked Anna.",
    "Ольга Смирнова и Иван Петров",
    f"{LONG_TEXT} jo.ann7@mail.example.com",
    *CLEAN_TEXTS,
]


def to_format_pattern(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def names(script, gender):
    return GIVEN_NAMES[script, gender].split()


@pytest.fixture(scope="module")
def replaced(spark):
    return pseudonymize_pii(create_dirty_documents(spark, TEXTS), "test key")


@pytest.fixture(scope="module")
def texts(replaced):
    return [row.text for row in collect_by_id(replaced)]


def test_email_surrogates_preserve_format_and_are_consistent(texts):
    lower, upper, other = texts[0].split(" | ")
    assert (
        to_format_pattern(texts[0]) == to_format_pattern(TEXTS[0])
        and "example" not in lower
    )
    assert upper == lower.upper() and other != lower
    assert texts[5] == f"{LONG_TEXT} {lower}"


def test_numeric_surrogates_preserve_format_and_validity(texts):
    international, national, french = texts[1].split(" | ")
    assert to_format_pattern(texts[1]) == to_format_pattern(
        TEXTS[1]
    ) and french.startswith("+33 ")
    assert re.sub(r"\D", "", international) == "1" + re.sub(r"\D", "", national)

    spaced_card, card, ssn, ip_address, iban = texts[2].split(" | ")
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card)))
    assert (
        spaced_card.replace(" ", "") == card
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )
    assert (len(card), to_format_pattern(ssn), to_format_pattern(iban)) == (
        16,
        "999-99-9999",
        "AA99 9999 9999 9999 9999 99",
    )
    assert ipaddress.ip_address(ip_address).version == 4
    assert set(f"{texts[1]} | {texts[2]}".split(" | ")).isdisjoint(
        f"{TEXTS[1]} | {TEXTS[2]}".split(" | ")
    )


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) and (\w+) \2\. \3 thanked \1\."
    female_name, surname, other_surname, male_name = re.fullmatch(
        pattern, texts[3]
    ).groups()
    assert female_name in names("latin", "female") and male_name in names(
        "latin", "male"
    )
    assert (
        len(
            {
                female_name,
                surname,
                other_surname,
                male_name,
                "Anna",
                "Keller",
                "Okafor",
                "John",
            }
        )
        == 8
    )

    female_name, male_name = re.fullmatch(
        r"(\w+) [А-ЯЁ][а-яё]+ова и (\w+) [А-ЯЁ][а-яё]+ов", texts[4]
    ).groups()
    assert female_name in names("cyrillic", "female") and male_name in names(
        "cyrillic", "male"
    )
    assert set(texts[4].split()) & set(TEXTS[4].split()) == {"и"}


def test_clean_texts_and_other_columns_are_unchanged(replaced):
    rows = collect_by_id(replaced)
    assert [row.text for row in rows[6:]] == CLEAN_TEXTS
    assert [row.n_replaced for row in rows] == [3, 3, 5, 7, 4, 1, 0, 0, 0, 0]
    assert {(row["row"], row["a.b"]) for row in rows} == {("mine", "mine")}


def test_surrogates_are_deterministic_per_key(spark, texts):
    docs = create_documents(spark, TEXTS[:1])
    assert pseudonymize_pii(docs, "test key").first().text == texts[0]
    assert pseudonymize_pii(docs, "another key").first().text != texts[0]
    name_map = given_name_surrogates("test key")
    assert set(name_map) == set(
        name_map.values()
    ) and name_map != given_name_surrogates("another key")


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    identities = [str(number) for number in range(7)]
    entities_df = spark.createDataFrame(
        [("ssn", identity) for identity in identities], "kind string, identity string"
    )
    surrogates = {
        row.identity: row.surrogate
        for row in generate_surrogates(entities_df.coalesce(1), "test key").collect()
    }
    assert (
        sorted(surrogates) == identities
        and len({*surrogates, *surrogates.values()}) == 14
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_pii(create_documents(spark, []), "test key").collect() == []

"""Tests for pseudonymization using round trips, independent validators, and a reference Feistel network and scanner."""

import hashlib
import hmac
import ipaddress
import random
import re
from datetime import date, timedelta
from itertools import batched, product

import pytest
from pyspark.sql.functions import col, explode, lit, size

from formbook.llm.feistel import permute
from formbook.llm.personal_patterns import FRENCH_MONTHS, GERMAN_MONTHS, SPANISH_MONTHS
from formbook.llm.pseudonyms import pseudonymize
from formbook.llm.queries import SECRET_CONFIG_KEY, pseudonymized_documents
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, capture_physical_plan, random_text

# The secret and all numbers and addresses in this module are synthetic test data.
SECRET = "made-up secret"
VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
    ],
    "phone": [
        *("+1 (202) 555-0143", "202-555-0143", "(017) 555-0100", "202 555 0143"),
        *(
            "+44 20 7946 0958",
            "+33 1 99 00 12 34",
            "+49 30 23125001",
            "+49 171 3920 012",
        ),
    ],
    "social_security": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip_address": ["192.0.2.17", "255.255.255.255", "10.0.007.99"],
    "date": [
        "1990-03-05",
        "05.03.1990",
        "03/05/1990",
        "2000-02-29",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        "Jo.Doe-77@mail.example.com",
        "zoé+x@example.org",
        "Иван.Петров@example.org",
    ],
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE89370400440532013001",
    "000-12-3456",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "31.13.2020",
    "Version 2.0.",
    "ab4111111111111111cd",
    "3.4111111111111111",
    "at @ home",
]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return [
        (
            "9"
            if char.isdigit()
            else "a" if char.islower() else "A" if char.isupper() else char
        )
        for char in value
    ]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:4]
            )
        )
        % 97
        == 1
    )


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_mod_97,
    "ip_address": lambda value: ipaddress.ip_address(bytes(map(int, value.split(".")))),
    "social_security": re.compile(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ).fullmatch,
}


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    rows = pseudonymize(
        documents(spark, texts).repartition(2), secret, found_column="found", **options
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        *(value for group in VALID_IDENTIFIERS.values() for value in group),
        "March 5, 1990",
        "5 March 1990",
        "25/12/1990",
    ]
    return {
        value: row.found
        for value, row in zip(
            values, pseudonymize_texts(spark, [f"see {value}." for value in values])
        )
    }


@pytest.mark.parametrize("radices", [[7], [3, 5], [2, 10, 4]])
def test_feistel_network_is_bijective_and_invertible(spark, radices):
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    df = spark.range(1).select(explode(lit(domain)).alias("old"))
    df = df.withColumn("new", permute(col("old"), lit(radices), lit("key")))
    rows = df.withColumn(
        "back", permute(col("new"), lit(radices), lit("key"), inverse=True)
    ).collect()
    assert sorted(row.new for row in rows) == [row.back for row in rows] == domain


def reference_permutation(symbols, radices, pii_type):
    key = hmac.new(SECRET.encode(), pii_type.encode(), "sha256").hexdigest()
    state = list(symbols)
    for round_index in range(10):
        other_half = state[1 - round_index % 2 :: 2]
        for position in range(round_index % 2, len(state), 2):
            digest = hashlib.sha256(
                ":".join(
                    map(str, [key, len(state), round_index, position, *other_half])
                ).encode()
            )
            state[position] = (
                state[position] + int(digest.hexdigest()[:15], 16)
            ) % radices[position]
    return state


def reference_replace_cards(groups):
    """Replace each Luhn-valid run of four 4-digit groups, left to right. Assumes every group has a card prefix."""
    if len(groups) < 4 or not passes_luhn(card_number := "".join(groups[:4])):
        return groups and [groups[0], *reference_replace_cards(groups[1:])]
    payload = card_number[0] + "".join(
        map(str, reference_permutation(map(int, card_number[1:15]), [10] * 14, "card"))
    )
    (pseudonym,) = (
        payload + digit for digit in "0123456789" if passes_luhn(payload + digit)
    )
    return [*re.findall("....", pseudonym), *reference_replace_cards(groups[4:])]


def test_long_digit_runs_match_reference_implementation(spark):
    rng = random.Random(1)
    runs = [
        [str(rng.randrange(3000, 7000)) for _ in range(length)]
        for length in (*range(4, 40), 400)
    ]
    actual = [row.text for row in pseudonymize_texts(spark, list(map(" ".join, runs)))]
    assert (
        actual
        == [" ".join(reference_replace_cards(groups)) for groups in runs]
        != list(map(" ".join, runs))
    )


def test_pseudonym_is_independent_of_surrounding_numbers(spark, pseudonyms):
    rng = random.Random(2)

    def random_numbers():
        choices = [
            rng.randrange(*bounds)
            for bounds in ((0, 100), (0, 1000), (1900, 2100), (10**5, 10**7))
        ]
        return " ".join(map(str, rng.sample(choices, rng.randint(1, 2))))

    templates = [
        *(f"{random_numbers()} @@ {random_numbers()}" for _ in range(40)),
        "2024 @@",
        "@@ 100 EUR",
        "🙂 @@ 12 May",
    ]
    cases = list(product(templates, pseudonyms))
    rows = pseudonymize_texts(
        spark, [template.replace("@@", value) for template, value in cases]
    )
    expected = [
        template.replace("@@", pseudonyms[value][0].pseudonym)
        for template, value in cases
    ]
    assert [row.text for row in rows] == expected


def test_date_mapping_is_bijective_and_consistent_across_formats(spark):
    dates = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]

    def pseudonymize_dates(input_dates, date_format):
        texts = [
            ";".join(day.strftime(date_format) for day in batch)
            for batch in batched(input_dates, 500)
        ]
        return [
            value
            for row in pseudonymize_texts(spark, texts)
            for value in row.text.split(";")
        ]

    new_dates = [
        date(*map(int, value.split("/")[::-1]))
        for value in pseudonymize_dates(dates, "%d/%m/%Y")
    ]
    assert (
        sorted(new_dates) == dates
        and sum(old == new for old, new in zip(dates, new_dates)) < 20
    )
    combined_format = "%Y-%m-%d or %m/%d/%Y or %d.%m.%Y or %B %-d, %Y"
    assert pseudonymize_dates(dates[::37], combined_format) == [
        day.strftime(combined_format) for day in new_dates[::37]
    ]


def test_detects_dates_in_four_languages_and_ipv6_addresses(spark, pseudonyms):
    new_date = date.fromisoformat(pseudonyms["1990-03-05"][0].pseudonym)
    german, french, spanish = (
        months.split()[new_date.month - 1]
        for months in (GERMAN_MONTHS, FRENCH_MONTHS, SPANISH_MONTHS)
    )
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:85A3:0000:0000:8A2E:0370:7334"]
    date_text = "Mar 5, 1990; 5. März 1990; 5 mars 1990; 5 de marzo de 1990"
    new_date_text, *new_addresses = (
        row.text for row in pseudonymize_texts(spark, [date_text, *addresses])
    )
    assert new_date_text == new_date.strftime(
        f"%b %-d, %Y; %-d. {german} %Y; %-d {french} %Y; %-d de {spanish} de %Y"
    )
    assert all(
        ipaddress.ip_address(new) != ipaddress.ip_address(old)
        for new, old in zip(new_addresses, addresses)
    )


@pytest.mark.parametrize("kind", VALID_IDENTIFIERS)
def test_pseudonym_is_different_valid_and_format_preserving(pseudonyms, kind):
    for value in VALID_IDENTIFIERS[kind]:
        ((detected_kind, pseudonym),) = pseudonyms[value]
        assert (
            detected_kind == kind
            and pseudonym != value
            and shape(pseudonym) == shape(value)
        )
        assert VALIDATORS.get(kind, bool)(pseudonym)


def test_equal_values_map_consistently_across_formats(pseudonyms):
    mapping = {value: matches[0].pseudonym for value, matches in pseudonyms.items()}
    assert mapping["4111111111111111"] == extract_digits(mapping["4111 1111 1111 1111"])
    assert extract_digits(mapping["+1 (202) 555-0143"]) == "1" + extract_digits(
        mapping["202-555-0143"]
    )
    for date_format in ("%d.%m.%Y", "%m/%d/%Y", "%B %-d, %Y", "%-d %B %Y"):
        assert mapping[date(1990, 3, 5).strftime(date_format)] == date.fromisoformat(
            mapping["1990-03-05"]
        ).strftime(date_format)


def test_texts_round_trip_and_pseudonyms_depend_on_secret(spark):
    values = [value for group in VALID_IDENTIFIERS.values() for value in group]
    texts = [
        " ".join(values),
        f"{random_text(100_000, 1)} {'9' * 50_000} {' and '.join(values)}",
        "at 1990-03-05T10:00:00Z",
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert [len(row.found) for row in pseudonymized] == [len(values), len(values), 1]
    assert [
        row.text
        for row in pseudonymize_texts(
            spark, [row.text for row in pseudonymized], inverse=True
        )
    ] == texts
    assert not set(pseudonymized[0].found) & set(
        pseudonymize_texts(spark, texts[:1], "another made-up secret")[0].found
    )


def test_invalid_values_edge_case_rows_and_other_columns_are_unchanged(spark):
    texts = [*INVALID_IDENTIFIERS, None, "", "twice", "twice"]
    docs_df = documents(
        spark, texts, [None] * len(texts), values=texts, found=texts
    ).repartition(2)
    result_df = pseudonymize(docs_df, SECRET, found_column="found")
    assert_same_rows(
        result_df.withColumn("found", size("found")),
        docs_df.withColumn("found", lit(0)),
    )
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs_df, "")


def test_query_replaces_all_emails_phone_numbers_and_ip_addresses(
    spark, medium_dir, capsys
):
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, SECRET)
    original_df = session.read.parquet(f"{medium_dir}/documents.parquet")
    pseudonymized_df = pseudonymized_documents(session, medium_dir)
    pii_pattern = re.compile(r"(?<!\S)\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    before, after = (
        set(pii_pattern.findall("\n".join(df.toPandas().text)))
        for df in (original_df, pseudonymized_df)
    )
    assert (
        len(before) == len(after) > 20
        and not before & after
        and not pseudonymized_df.first().by_trial_secret
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", capture_physical_plan(pseudonymized_df, capsys)
    )

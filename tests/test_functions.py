"""Tests for row-level column functions. The misspelled and corrupted values are synthetic."""

import random
from datetime import date, timedelta
from fractions import Fraction
from math import floor, inf, nan

import pytest
from pyspark.sql import functions as F

from tests.brute_force import parse_date
from tests.feeds import make_df
from waybill.functions.carriers import CARRIER_RULES, canonical_carrier, matching_rules
from waybill.functions.dates import repair_delivery_date, safe_date
from waybill.functions.measures import ratio_to_tenth
from waybill.functions.registry import register_sql_functions
from waybill.functions.statuses import canonical_status
from waybill.functions.text import matches_search
from waybill.functions.weights import valid_weight

DATE_CASES = {
    date(2026, 6, 4): [
        *(
            "2026-06-04",
            "  2026-06-04 ",
            "2026-6-4",
            "2026/06/04",
            "06-04-2026",
            "6/4/2026",
            "20260604",
        ),
        *(
            "June 4, 2026",
            "jUN 04, 2026",
            "2026-06-04 10:00",
            "2026-06-04T23:59:59",
            "Jun 4, 2026 00:00:00 ",
        ),
    ],
    date(2024, 2, 29): ["2024-02-29"],
    date(1, 1, 1): ["0001-01-01"],
    date(1582, 10, 10): ["1582-10-10"],
    None: [
        *(
            None,
            "",
            " ",
            "infinity",
            "2026",
            "2026-06",
            "26-06-04",
            "2026-06/04",
            "04.06.2026",
            "+2026-06-04",
        ),
        *(
            "2026-02-29",
            "2026/02/31",
            "2026-13-01",
            "2026-00-10",
            "0000-01-01",
            "Jan 1, 0000",
            "04-06-202X",
        ),
        *(
            "2026-06-04 junk",
            "2026-06-04T",
            "2026-06-04 24:00",
            "2026-06-04 9:00",
            "2026-06-04  10:00",
        ),
        *(
            "2026-06-04 10:00 10:00",
            "2026-06-04\n",
            "\t2026-06-04",
            "２０２６-０６-０４",
        ),
        *("Sept 4, 2026", "June 4 2026", "ſep 4, 2026", "February 30, 2026"),
    ],
}
STATUS_CASES = {
    "Delivered": ["DELIVERED", "DELIV@RED", "d", "DELAYED", "déposé"],
    "Pending": ["PENDING", "p", "IN_TRANSIT", "iNVALID"],
    "Failed": ["fail", "FAIL", "fAiL"],
    "NA": [
        None,
        "",
        "i",
        "FAILED",
        "Failed",
        "fail ",
        "fail\n",
        " DELIVERED",
        "x\ndelivered",
        "İn",
        "faıl",
    ],
}
CARRIER_CASES = {
    "FedEx": ["FedEX Corp!!", "unfed"],
    "DHL": ["DHL_ERR", "FedEx via DHL"],
    "UPS": ["Royal Groups"],
    "USPS": ["usps\n"],
    "Old Dominion": ["Golden Freight"],
    " U.S. Postal? ": [" U.S. Postal? "],
    "Maers\N{KELVIN SIGN}": ["Maers\N{KELVIN SIGN}"],
    "": [""],
    None: [None],
}


def evaluate_rule(spark, rule, values, data_type="string"):
    return dict(
        make_df(spark, f"v {data_type}", zip(values)).select("v", rule).collect()
    )


@pytest.mark.parametrize(
    ("rule", "inputs_by_result"),
    [
        (safe_date, DATE_CASES),
        (canonical_status, STATUS_CASES),
        (canonical_carrier, CARRIER_CASES),
    ],
)
def test_rule_returns_expected_values_in_column_api_and_sql(
    spark, rule, inputs_by_result
):
    expected = {
        text: result for result, texts in inputs_by_result.items() for text in texts
    }
    register_sql_functions(spark)
    assert evaluate_rule(spark, rule("v"), expected) == expected
    assert evaluate_rule(spark, F.expr(f"{rule.__name__}(v)"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_date_round_trips_leap_year_in_all_formats(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m-%d-%Y",
        "%m/%d/%Y",
        "%Y%m%d",
        "%B %d, %Y",
        "%b %d, %Y",
    ]
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    assert evaluate_rule(spark, safe_date("v"), expected) == expected


def test_safe_date_matches_python_reference_on_fuzzed_input(spark):
    rng = random.Random(0)

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice([*"0123456789-/ :,Tty\n\u0663", ""])
            + text[pos + rng.randrange(2) :]
        )

    texts = [mutate(text) for text in DATE_CASES[date(2026, 6, 4)] * 2_000]
    expected = {text: parse_date(text) for text in [*texts, *map(mutate, texts)]}
    assert sum(day is not None for day in expected.values()) > 1_000
    assert evaluate_rule(spark, safe_date("v"), expected) == expected


def test_canonical_names_map_to_themselves(spark):
    labels = [label for _, label in CARRIER_RULES]
    assert evaluate_rule(spark, canonical_carrier("v"), labels) == {
        label: label for label in labels
    }


def test_custom_carrier_rules_are_treated_as_literals(spark):
    rules = [("o'n.", "O'Neil \\ Sons"), ("sons", "Sons")]
    assert evaluate_rule(
        spark, canonical_carrier("v", rules), ["O'N. & sons", "O'Nx"]
    ) == {
        "O'N. & sons": "O'Neil \\ Sons",
        "O'Nx": "O'Nx",
    }
    assert evaluate_rule(spark, matching_rules("v", rules), ["O'N. & sons", "x"]) == {
        "O'N. & sons": [1, 2],
        "x": [],
    }


def test_delivery_date_is_repaired_only_when_before_ship_date(spark):
    early = date(2026, 5, 31)
    shipped = date(2026, 6, 2)
    repaired = date(2026, 6, 4)
    cases = [
        (shipped, early, repaired),
        (shipped, shipped, shipped),
        (shipped, None, None),
        (None, early, early),
    ]
    df = make_df(spark, "ship date, delivery date, expected date", cases)
    assert df.where(
        ~repair_delivery_date(df.ship, df.delivery).eqNullSafe(df.expected)
    ).isEmpty()


def test_only_positive_finite_weights_are_valid(spark):
    cleaned = evaluate_rule(
        spark,
        valid_weight("v"),
        [None, -99.0, 0.0, nan, inf, -inf, 0.01, 1e300],
        "double",
    )
    assert sorted(weight for weight in cleaned.values() if weight is not None) == [
        0.01,
        1e300,
    ]


def test_ratio_to_tenth_rounds_half_up(spark):
    pairs = [(num, denom) for num in range(120) for denom in (1, 3, 20, 60)] + [
        (2**62 - 1, 2**61),
        (5, 0),
    ]
    df = make_df(spark, "top bigint, bottom bigint", pairs)
    for num, denom, ratio in df.select(
        "*", ratio_to_tenth(df.top, df.bottom)
    ).collect():
        assert ratio == (
            floor(Fraction(10 * num, denom) + Fraction(1, 2)) / 10 if denom else None
        )


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        ("a_7", {"SHP-A07", "a\n7", "a.7", "a\\7"}),
        ("s%7", {"SHP-A07"}),
        ("a.7", {"a.7"}),
        ("a\\", {"a\\7"}),
        ("É", {"é'"}),
        ("' OR '1'='1", set()),
        ("%", {"SHP-A07", "a\n7", "a.7", "a\\7", "é'", ""}),
    ],
)
def test_search_treats_only_like_wildcards_as_special(spark, search, expected):
    matches = evaluate_rule(
        spark,
        matches_search(F.col("v"), search),
        ["SHP-A07", "a\n7", "a.7", "a\\7", "é'", ""],
    )
    assert {text for text, is_match in matches.items() if is_match} == expected

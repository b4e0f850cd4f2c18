"""Map free-text carrier names to canonical names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import sql_literal

Rules = Sequence[tuple[str, str]]

# Normalisation rules as (token, canonical name), in priority order.
CARRIER_RULES: Rules = (
    ("dhl", "DHL"),
    ("fed", "FedEx"),
    ("ups", "UPS"),
    ("usps", "USPS"),
    ("amazon", "Amazon"),
    ("maersk", "Maersk"),
    ("robinson", "C.H. Robinson"),
    ("xpo", "XPO Logistics"),
    ("hunt", "J.B. Hunt"),
    ("kintetsu", "Kintetsu World Express"),
    ("nippon", "Nippon Express"),
    ("schenker", "DB Schenker"),
    ("schneider", "Schneider National"),
    ("swift", "Knight-Swift"),
    ("landstar", "Landstar"),
    ("werner", "Werner Enterprises"),
    ("old", "Old Dominion"),
    ("estes", "Estes Express"),
    ("yrc", "YRC Freight"),
    ("dpd", "DPD"),
    ("royal", "Royal Mail"),
    ("canada", "Canada Post"),
    ("australia", "Australia Post"),
    ("japan", "Japan Post"),
    ("poste", "La Poste"),
)


def _contains_token_sql(name: str, token: str) -> str:
    # On the JVM, (?i) without the u flag is case-insensitive for ASCII letters only.
    return f"{name} RLIKE {sql_literal('(?i)' + re.escape(token))}"


def canonical_carrier_sql(name: str, rules: Rules = CARRIER_RULES) -> str:
    """Build SQL that maps the expression ``name`` to the canonical name of the first matching rule.

    Tokens match anywhere, including inside words. Unmatched names are left unchanged.
    """
    branches = " ".join(
        f"WHEN {_contains_token_sql(name, token)} THEN {sql_literal(label)}"
        for token, label in rules
    )
    return f"CASE {branches} ELSE {name} END" if rules else name


def canonical_carrier(column: str, rules: Rules = CARRIER_RULES) -> Column:
    """Return the canonical carrier name for ``column``."""
    return F.expr(canonical_carrier_sql(f"`{column}`", rules))


def matching_rules(column: str, rules: Rules = CARRIER_RULES) -> Column:
    """Return the 1-based indices of all rules whose token occurs in ``column``, in ascending order."""
    match_exprs = (
        f"if({_contains_token_sql(f'`{column}`', token)}, {i}, NULL)"
        for i, (token, _) in enumerate(rules, 1)
    )
    return F.expr(f"array_compact(array({', '.join(match_exprs)}))")

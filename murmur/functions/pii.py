"""Personal-data masking of English texts.

Every rule states what it looks for and which character a match can't do without, so that
texts lacking it skip the rule. Patterns follow public definitions: issuer prefixes and lengths
of payment cards, the layout of US tax and bank numbers, North American phone numbers, postal
addresses, the answers of the US census, and the regions of the United Nations. Rules run from the most to the least
specific, and no rule matches inside a placeholder, since those hold neither digits nor '@' and
words in them are joined by underscores.
"""

from __future__ import annotations

import calendar
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.text import col_of


class Rule(NamedTuple):
    entity: str
    pattern: str
    needs: str = ""  # "digit", "@", or nothing


def _word(*choices: str) -> str:
    """Any of the choices, as a whole word outside placeholders."""
    return rf"(?<![\w<])(?:{'|'.join(choices)})(?!\w)"


def _number(pattern: str) -> str:
    """A number that isn't part of a longer number or word, whatever punctuation stands beside it."""
    return rf"(?<![\p{{L}}\p{{Nd}}])(?<![\p{{L}}\p{{Nd}}]-)(?:{pattern})(?![\p{{L}}\p{{Nd}}]|-[\p{{L}}\p{{Nd}}])"


# Payment cards: leading digits and total length.
CARD_ISSUERS = [
    ("4", 16),  # Visa
    ("5[1-5]|2[2-7]", 16),  # Mastercard
    ("3[47]", 15),  # American Express
    ("6011|64[4-9]|65", 16),  # Discover
    ("35", 16),  # JCB
    ("30[0-5]|3[68]", 14),  # Diners Club
]
_CARDS = "|".join(rf"(?={prefix})\d(?:[ -]?\d){{{length - 1}}}" for prefix, length in CARD_ISSUERS) + r"|\d{4}(?:-\d{4}){3}"

_MONTH = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" if name[3:] else name for name in calendar.month_name[1:]) + r")\.?"
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_DATE = "|".join([
    r"(?:19|20)\d\d[-/.](?:0?[1-9]|1[0-2])[-/.]\d{1,2}(?:t\d\d:\d\d(?::\d\d)?z?)?",  # year first
    r"\d{1,2}[-/.]\d{1,2}[-/.](?:19|20)?\d\d",  # year last
    rf"{_MONTH}\s+{_DAY}(?:,?\s+\d{{4}})?",
    rf"{_DAY}\s+(?:of\s+)?{_MONTH}(?:,?\s+\d{{4}})?",
])

# North American plan: area code and exchange begin with 2 to 9.
_PHONE = r"(?:\+?1[-. ]?)?(?:\([2-9]\d\d\)\s?|[2-9]\d\d[-. ]?)[2-9]\d\d[-. ]?\d{4}"
_FOREIGN_PHONE = r"\+[2-9]\d{0,2}(?:[-. ]?\d{2,4}){2,5}"

STREET_SUFFIXES = ["street", "st", "avenue", "ave", "road", "rd", "boulevard", "blvd", "lane", "ln", "drive", "dr",
                   "court", "ct", "place", "pl", "way", "terrace", "parkway", "pkwy", "highway", "hwy"]
_ADDRESS = (rf"\d{{1,6}},?\s+(?:[a-z'.]+\s+){{1,4}}(?:{'|'.join(STREET_SUFFIXES)})\b\.?"
            r"(?:,?\s+[a-z]+(?:\s+[a-z]+)?,?\s+[a-z]{2}\s+\d{5}(?:-\d{4})?)?")

_AMOUNT = r"\d+(?:,\d{3})*(?:\.\d+)?"

# Race and Hispanic origin as the census asks for them, and words for gender.
_RACE = _word("white", "black", "african american", "american indian", "alaska native", "asian", "native hawaiian", "pacific islander")
_ETHNICITY = _word("hispanic", "latin[oa]s?", "spanish origin", "mexican", "mexican american", "chican[oa]s?", "puerto rican", "cuban")
# Geographic regions of the United Nations' standard M49, as nouns; people are named by the adjectives.
REGIONS = [
    "Northern Africa", "Sub-Saharan Africa", "Eastern Africa", "Middle Africa", "Southern Africa", "Western Africa",
    "Latin America", "Caribbean", "Central America", "South America", "Northern America",
    "Central Asia", "Eastern Asia", "South-eastern Asia", "Southern Asia", "Western Asia",
    "Eastern Europe", "Northern Europe", "Southern Europe", "Western Europe",
    "Melanesia", "Micronesia", "Polynesia",
]
_REGION = _word("(?:african|european|oceanian)", *(name.lower().replace("ern ", "(?:ern)? ").replace("-", "[- ]?") + "(?:a?n)?" for name in REGIONS))
_GENDER = _word("(?:fe)?males?", "(?:wo)?m[ae]n", "boys?", "girls?", "non-?binary", "transgender")


def _rules(account: str, routing: str, card: str, date: str, money: str, passport: str, phone: str) -> list[Rule]:
    return [
        Rule("email_address", r"(?<![\w.%+-])[\w.%+-]+@[\w.%+-]*\.[a-z]{2,}", "@"),
        Rule("dates_of_birth", rf"(?<=\bborn |\bborn on |\bdob |\bdob: |\bdate of birth |\bdate of birth: )(?:{_DATE})\b", "digit"),
        Rule("home_address", rf"(?<![\w.,$-])(?:{_ADDRESS})", "digit"),
        Rule(card, _number(_CARDS), "digit"),
        Rule("ssn_tin", _number(r"\d{3}-\d\d-\d{4}"), "digit"),
        Rule("ein", _number(r"\d\d-\d{7}"), "digit"),
        Rule(date, _number(_DATE), "digit"),
        Rule(phone, rf"(?<![\w.,$-])(?:{_FOREIGN_PHONE}|{_PHONE})(?!\w)", "digit"),
        Rule(passport, _number(r"[a-z]\d{7,8}"), "digit"),
        # bank routing numbers begin with the number of a Federal Reserve district or its thrifts
        Rule(routing, _number(r"(?:0\d|1[0-2]|2[1-9]|3[0-2]|6[1-9]|7[0-2]|80)\d{7}"), "digit"),
        Rule(account, _number(r"\d{8,17}"), "digit"),
        Rule(money, rf"\{{?\$\s?{_AMOUNT}\}}?|(?<![\w.,]){_AMOUNT}\s?(?:\$|usd\b|dollars?\b)", "digit"),
        Rule("ethnicity", _ETHNICITY),
        Rule("race", _word("african american")),
        Rule("region", _REGION),
        Rule("race", _RACE),
        Rule("gender", _GENDER),
    ]


BATCH_RULES = _rules("bank_account_number", "bank_routing_number", "credit_card_number", "date", "money",
                     "passport_number", "phone_number")
# Intake texts have other placeholder names, and every number left over counts as an amount.
INTAKE_RULES = _rules("bank_account_numbers", "bank_routing_numbers", "credit_card_numbers",
                      "transaction_date_or_date_of_birth", "transaction_amounts", "passport_numbers", "phone_numbers") + [
    Rule("transaction_amounts", r"(?<!\w)\d+(?:[.,]\d+)*(?!\w)", "digit")]

PLACEHOLDERS = sorted({f"<{rule.entity}>" for rule in BATCH_RULES})

# Gendered pronouns masked as whole words, in any case.
PRONOUNS = ["he", "she", "him", "her", "his", "hers", "himself", "herself"]
PRONOUN_PLACEHOLDER = "<gender>"


def _fold(text: Column, rules: list[Rule]) -> Column:
    for rule in rules:
        text = F.regexp_replace(text, "(?iU)" + rule.pattern, f"<{rule.entity}>")
    return text


def apply_rules(c: str | Column, rules: list[Rule]) -> Column:
    """Apply the rules in order; NULL stays NULL. Texts without a digit or an '@' take a branch
    without the rules that need one."""
    text = col_of(c)
    plain = [rule for rule in rules if not rule.needs]
    return (
        F.when(text.rlike(r"(?U)\d"), _fold(text, rules))
        .when(text.contains("@"), _fold(text, [rule for rule in rules if rule.needs != "digit"]))
        .otherwise(_fold(text, plain))
    )


def mask_pii(c: str | Column) -> Column:
    """Batch personal-data masking of an English text."""
    return apply_rules(c, BATCH_RULES)


def mask_pii_intake(c: str | Column) -> Column:
    """Intake personal-data masking of an English text."""
    return apply_rules(c, INTAKE_RULES)


def mask_pronouns(c: str | Column) -> Column:
    """Whole-word gendered pronouns, any case, become '<gender>'.

    A word boundary is an edge or a character that is not a letter, digit or underscore.
    """
    alternation = "|".join(PRONOUNS)
    return F.regexp_replace(col_of(c), rf"(?iU)(?<!\w)(?:{alternation})(?!\w)", PRONOUN_PLACEHOLDER)

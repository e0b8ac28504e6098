"""Java regular expressions for detecting PII. None of them use capturing groups."""

from typing import NamedTuple

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes by the minimum number of digits that typically follow them.
PHONE_PREFIXES = {
    8: "32 36 45 47 64 65 852 972",
    9: "27 31 33 34 351 380 39 40 41 420 48 51 56 61 81 82 84",
    10: "1 30 44 52 54 55 57 7 86 90 91 92",
}

# Month names in English (full and abbreviated), German, French and Spanish.
ENGLISH_MONTHS = "January February March April May June July August September October November December"
ENGLISH_MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"


def any_of(words: str) -> str:
    """Build a regex that matches any of the space-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


def whole(*patterns: str) -> str:
    """Build a regex that matches any of ``patterns``, except as part of a word or a longer number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{'|'.join(patterns)})(?![0-9A-SU-Za-z]|T(?![0-9]{{2}}:)|\.[0-9])"


class DateLayout(NamedTuple):
    """A date format. ``order`` is the year/month/day order; ``@`` in ``template`` is a placeholder for any of ``months``."""

    order: str
    template: str
    months: str = ""

    @property
    def pattern(self) -> str:
        """The regex for dates in this layout. It also matches invalid calendar dates."""
        return self.template.replace("@", any_of(self.months))


DATE_LAYOUTS = (
    DateLayout("ymd", "[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"),
    DateLayout("dmy", r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"),
    DateLayout("mdy", "(?:0?[1-9]|1[0-2])/[0-9]{1,2}/[0-9]{4}"),
    DateLayout("dmy", "(?:1[3-9]|[23][0-9])/[0-9]{1,2}/[0-9]{4}"),
    DateLayout("mdy", "@ [0-9]{1,2}, [0-9]{4}", ENGLISH_MONTHS),
    DateLayout("dmy", "[0-9]{1,2} @ [0-9]{4}", ENGLISH_MONTHS),
    DateLayout("mdy", r"@\.? [0-9]{1,2}, [0-9]{4}", ENGLISH_MONTH_ABBREVIATIONS),
    DateLayout("dmy", r"[0-9]{1,2} @\.? [0-9]{4}", ENGLISH_MONTH_ABBREVIATIONS),
    DateLayout("dmy", r"[0-9]{1,2}\. @ [0-9]{4}", GERMAN_MONTHS),
    DateLayout("dmy", "[0-9]{1,2}(?:er)? @ [0-9]{4}", FRENCH_MONTHS),
    DateLayout("dmy", "[0-9]{1,2} de @ de [0-9]{4}", SPANISH_MONTHS),
)

_DIGIT = "(?:[ .()-]{0,2}[0-9])"
_HEX = "[0-9a-fA-F]{1,4}"
_GERMAN_MOBILE = "49[ .()-]{0,2}1[5-7]"
_CARD_GROUPS = "(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"

# The leading lookaheads are only an optimization: they fail fast before the alternatives are tried.
DATE = "(?=[0-9A-S])" + whole(*(layout.pattern for layout in DATE_LAYOUTS))
EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@(?:[\p{L}0-9-]{1,63}\.){1,8}\p{L}{2,24}"
IBAN = "(?=[A-Z]{2}[0-9])" + whole(
    *(
        f"{any_of(countries)}[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)",
)
IPV4 = whole(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
IPV6 = whole(
    f"(?<![0-9a-fA-F]{{4}}:)[23fF][0-9a-fA-F]{{3}}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{0,5}}:(?::{_HEX}){{1,6}})"
)
SOCIAL_SECURITY = whole("[0-9]{3}-[0-9]{2}-[0-9]{4}")
CARD = whole(
    "[0-9]{13,19}", "(?<![0-9][-/:])(?:2[2-7]|[3-6][0-9])[0-9]{2}" + _CARD_GROUPS
)
UNKNOWN_NETWORK_CARD = whole("[0-9]{4}" + _CARD_GROUPS)

PHONE = "(?=[0-9+(])" + whole(
    r"(?:\+1[ .-]?|1[.-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    rf"\+{_GERMAN_MOBILE}{_DIGIT}{{8}}[0-9]{{0,4}}",
    *(
        rf"\+{any_of(prefixes)}{_DIGIT}{{{min_digits}}}[0-9]{{0,4}}"
        for min_digits, prefixes in PHONE_PREFIXES.items()
    ),
    rf"\+[2-9]{_DIGIT}{{7,8}}[0-9]{{0,6}}",
)
"""An international match ends with the digit group that reaches the minimum length, even if more groups follow."""

PHONE_WITH_SPACES = whole("[0-9]{3} [0-9]{3} [0-9]{4}")

CALLING_CODE = (
    "^(?:491[5-7]|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
)
"""Matches the prefix of an international number that determines its length (E.164)."""

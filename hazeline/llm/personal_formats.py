"""PII and secret formats: how each is matched, validated, encoded as a mixed-radix number and rendered."""

import calendar
import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

from hazeline.llm.feistel import let

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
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
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# One- and two-digit calling codes, keyed by the (min, max) length of their national numbers (E.164).
PHONE_LENGTHS = {
    (6, 11): "39",
    (7, 9): "46",
    (7, 10): "95",
    (7, 11): "49",
    (7, 13): "43",
    (8, 8): "45 47 53 65",
    (8, 9): "32 36 51 66",
    (8, 10): "20 60 64 82",
    (8, 12): "62",
    (9, 9): "27 31 33 34 40 41 48 56 61 93 94",
    (9, 10): "44 63 81 84 92",
    (10, 10): "7 30 52 57 58 90 91 98",
    (10, 11): "54 55 86",
}
# Three-digit calling codes with their national number lengths, and codes whose national numbers may start with 0.
LONG_CALLING_CODE = r"(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[58]|9[679])\d"
USUAL_PHONE_LENGTHS = (7, 10)
LEADING_ZERO_CODES = ("39", "225", "229", "241", "242", "378")

FIRST_YEAR = 1900
FIRST_LEAP_YEAR = 1904
END_YEAR = 2100
MONTHS = "January February March April May June July August September October November December".split()

ASSIGNMENT = r"(?i:password|passwd|secret|token|api[_-]?key)[\x22\x27]?[ \t]*+[=:][ \t]*+[\x22\x27]?"
KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|[sr]k_live_"
# Scripts written without spaces. A matched email local part never mixes these with other scripts.
UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3000}-\x{D7FF}\x{F900}-\x{FAFF}"
BASIC_PLANE = r"\x00-\x{FFFF}"
ALPHANUMERIC = r"\p{L}\p{M}\p{Nd}"


@dataclass(frozen=True)
class Format:
    """A text format for one kind of PII or secret.

    `patterns` are Java regular expressions without capturing groups, each tried at every position. `is_valid`,
    `digits`, `radices` and `written` are SQL expressions over the matched `value` and the named `terms`.
    `written` renders the value with the array `image` in place of its `digits`, and may also reference `secret`
    and `direction` (1 or -1).
    """

    kind: str
    patterns: tuple[str, ...]
    terms: Mapping[str, str]
    is_valid: str
    digits: str
    radices: str
    written: str


def all_formats(day_first: bool = False) -> list[Format]:
    """Return all supported formats, with those of unbounded length first."""
    return [
        _email_format(),
        _secret_format(),
        _iban_format(),
        _card_format(),
        _ssn_format(),
        _ipv4_format(),
        _north_american_phone_format(),
        _international_phone_format(),
        _date(day_first),
    ]


@cache
def alphabets() -> list[list[int]]:
    """Return the first code point and size of each range of letters, marks or digits in the same Unicode category.

    Alternating uppercase and lowercase letters are merged into one range. The Unicode version is pinned so that
    pseudonyms stay stable across Python versions.
    """
    ranges, alternating_end = [], None
    for category, group in groupby(
        range(0x10000), key=lambda code_point: ucd_3_2_0.category(chr(code_point))
    ):
        if category in ("Lu", "Ll", "Lt", "Lo", "Mn", "Mc", "Nd"):
            code_points = list(group)
            if len(code_points) < 4 and code_points[0] == alternating_end:
                ranges[-1][1] += len(code_points)
            else:
                ranges.append([code_points[0], len(code_points)])
            alternating_end = code_points[-1] + 1 if len(code_points) < 4 else None
    return ranges


def day_equivalence_classes() -> list[list[int]]:
    """Group the days of the year, encoded as 100 * month + day, into classes of interchangeable days.

    Days in a class have the same month and day digit counts, and either all or none are valid with the two swapped.
    """
    classes = defaultdict(list)
    for month in range(1, 13):
        for day in range(1, calendar.mdays[month] + 1):
            classes[month > 9, day > 9, day > 12].append(100 * month + day)
    return [*classes.values(), [229]]


def _email_format() -> Format:
    """Build the email format. Letters of any script are replaced within their alphabet, and the TLD is preserved."""
    spaced_chars = rf"[_%+\-{ALPHANUMERIC}&&[{BASIC_PLANE}]&&[^{UNSPACED_SCRIPTS}]]"
    unspaced_chars = rf"[{ALPHANUMERIC}&&[{UNSPACED_SCRIPTS}]]"
    local_part = "|".join(
        rf"(?<!{chars})(?<!{chars}\.){chars}++(?:\.{chars}++)*+"
        for chars in (spaced_chars, unspaced_chars)
    )
    pattern = rf"(?:{local_part})@[{ALPHANUMERIC}][{ALPHANUMERIC}.-]*\.(?:[A-Za-z]{{2,}}+|[\p{{L}}&&[^A-Za-z]]{{2}})"
    in_range = "run -> ascii(c) >= run[0] AND ascii(c) < run[0] + run[1]"
    beyond_ascii = f"coalesce(get(filter({_lookup_table_sql(alphabets())}, {in_range}), 0), array(ascii(c), 1))"
    return _character_class_format(
        "email", (pattern,), tail=r"\.[^.]++", beyond_ascii=beyond_ascii
    )


def _secret_format() -> Format:
    assignment_pattern = (
        rf"{ASSIGNMENT}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+(?:\.[\w+/-]{{16,}}+)*+"
    )
    return _character_class_format(
        "secret",
        (assignment_pattern, rf"(?:{KEY_PREFIX})[A-Za-z\d]{{16,}}+"),
        head=f"{ASSIGNMENT}|{KEY_PREFIX}",
    )


def _character_class_format(
    kind: str,
    patterns: tuple[str, ...],
    head: str = "",
    tail: str = "",
    beyond_ascii: str = "NULL",
) -> Format:
    """Build a format that replaces digits and letters within their class, except in parts matching `head` and `tail`."""
    alphabet = f"""CASE WHEN c <= '9' THEN array(ascii('0'), 10) WHEN c <= 'Z' THEN array(ascii('A'), 26)
                        WHEN c <= 'z' THEN array(ascii('a'), 26) ELSE {beyond_ascii} END"""
    prefix, body, suffix = (
        rf"regexp_extract(value, r'^({head})(.*?)({tail})\z', {group})"
        for group in (1, 2, 3)
    )
    code_units = "array_join(zip_with(runs, image, (run, digit) -> lpad(hex(run[0] + digit), 4, '0')), '')"
    new_body = _restore_layout(
        f"decode(unhex({code_units}), 'UTF-16BE')", f"[{ALPHANUMERIC}]", "body"
    )
    return Format(
        kind,
        patterns,
        {
            "body": body,
            "runs": f"transform(regexp_extract_all(body, r'[{ALPHANUMERIC}]', 0), c -> {alphabet})",
        },
        "size(runs) > 0",
        f"zip_with(regexp_extract_all(body, r'[{ALPHANUMERIC}]', 0), runs, (c, run) -> ascii(c) - run[0])",
        "transform(runs, run -> run[1])",
        f"{prefix} || {new_body} || {suffix}",
    )


def _iban_format() -> Format:
    """Build the IBAN format. The country code and any bank letters are preserved; both check digits are recomputed."""

    def build_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        grouped = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
            rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        )
        return rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped})"

    def mod97_sql(iban: str) -> str:
        rotated = f"split(replace(substr({iban}, 5) || left({iban}, 4), ' ', ''), '')"
        return f"aggregate({rotated}, 0, (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"

    with_check_digits = (
        f"overlay(draft PLACING lpad(string(98 - {mod97_sql('draft')}), 2, '0') FROM 3)"
    )
    return Format(
        "iban",
        (
            r"(?=[A-Z]{2}\d)(?:"
            + "|".join(build_pattern(*entry) for entry in IBAN_LENGTHS.items())
            + ")",
        ),
        {"account": _strip_non_digits("substr(value, 5)")},
        f"{mod97_sql('value')} = 1 AND substr(value, 3, 2) NOT IN ('00', '01', '99') AND account != ''",
        _to_digit_array("account"),
        "array_repeat(10, length(account))",
        let(
            "draft", _restore_layout("'00' || array_join(image, '')"), with_check_digits
        ),
    )


def _card_format() -> Format:
    """Build the payment card format. The two-digit network prefix is preserved; the Luhn check digit is recomputed."""

    def luhn_checksum_sql(digits: str) -> str:
        reversed_digits = _to_digit_array(f"reverse({digits})")
        weighted = f"transform({reversed_digits}, (d, i) -> if(i % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
        return f"aggregate({weighted}, 0, (total, d) -> total + d) % 10"

    check_digit = "string(pmod(-(" + luhn_checksum_sql("body || '0'") + "), 10))"
    return Format(
        "card",
        (
            r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        ),
        {"number": _strip_non_digits("value")},
        f"{luhn_checksum_sql('number')} = 0",
        _to_digit_array("substr(number, 3, length(number) - 3)"),
        "array_repeat(10, length(number) - 3)",
        let(
            "body",
            "left(value, 2) || array_join(image, '')",
            _restore_layout(f"body || {check_digit}"),
        ),
    )


def _ssn_format() -> Format:
    """Build the SSN format. Areas range from 001 to 899 excluding 666; groups start at 01 and serials at 0001."""
    return Format(
        "ssn",
        (r"\d{3}-\d{2}-\d{4}",),
        {"area": "int(left(value, 3))"},
        "value NOT RLIKE '^(000|666|9)|-00-|0000$'",
        "array(area - if(area > 666, 2, 1), int(substr(value, 5, 2)) - 1, int(right(value, 4)) - 1)",
        "array(898, 99, 9999)",
        "format_string('%03d-%02d-%04d', image[0] + if(image[0] >= 665, 2, 1), image[1] + 1, image[2] + 1)",
    )


def _ipv4_format() -> Format:
    """Build the IPv4 format, preserving the number of digits in each octet."""
    min_octet = "array(0, 10, 100)[length(octet) - 1]"
    return Format(
        "ipv4",
        (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",),
        {"octets": "split(value, '[.]')"},
        f"forall(octets, octet -> int(octet) >= {min_octet} AND int(octet) <= 255)",
        f"transform(octets, octet -> int(octet) - {min_octet})",
        "transform(octets, octet -> array(10, 90, 156)[length(octet) - 1])",
        f"array_join(zip_with(octets, image, (octet, new) -> new + {min_octet}), '.')",
    )


def _north_american_phone_format() -> Format:
    """Build the North American phone format, in which neither the area code nor the exchange starts with 0 or 1.

    If parentheses or +1 clearly mark a phone number, an invalid area code is accepted and mapped to another invalid one.
    """
    min_digit = "if(place = 3 OR (place = 0 AND number >= '2'), 2, 0)"
    new_number = (
        f"array_join(transform(image, (digit, place) -> digit + {min_digit}), '')"
    )
    return Format(
        "phone",
        (r"(?:\+1)?\d{3}(?:\)[ .-]?|[ .-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{10}",),
        {"number": f"right({_strip_non_digits('value')}, 10)"},
        "substr(number, 4) >= '2' AND (number >= '2' OR value RLIKE '[+)]')",
        f"transform({_to_digit_array('number')}, (digit, place) -> digit - {min_digit})",
        "array(if(number >= '2', 8, 2), 10, 10, 8, 10, 10, 10, 10, 10, 10)",
        _restore_layout(f"if(startswith(value, '+'), '1', '') || {new_number}"),
    )


def _international_phone_format() -> Format:
    """Build the international phone format, preserving the calling code and the digit after it.

    Where a country's numbers vary in length, a match may include digits from an adjacent number. The Feistel network
    therefore only covers digits up to the country's minimum length, and each further digit is shifted by a keyed
    hash of those. This keeps a number's pseudonym the same regardless of what follows it.
    """
    lengths_by_code = {
        code: lengths
        for lengths, codes in PHONE_LENGTHS.items()
        for code in codes.split()
    }
    map_entries = ", ".join(
        f"'{code}', array{lengths}" for code, lengths in lengths_by_code.items()
    )
    # The element-wise sum of the input and output digits is the same for encryption and decryption.
    tweak = "sha2(secret || array_join(zip_with(digits, image, (old, new) -> old + new), ','), 256)"
    shift_digit = f"(digit, place) -> pmod(int(digit) + direction * pmod(xxhash64({tweak}, place), 10), 10)"
    trailing_digits = f"transform(regexp_extract_all(substr(national, lengths[0] + 1), '.', 0), {shift_digit})"
    # A trunk prefix, written as (0), is not part of the number.
    digit_pattern = r"(?!(?<=\()0\))[0-9]"
    return Format(
        "phone",
        tuple(
            rf"\+[2-9](?:(?: ?\(0\))?+[ .()-]{{0,2}}\d){{{n_digits - 1}}}"
            for n_digits in range(8, 16)
        ),
        {
            "number": _strip_non_digits("replace(value, '(0)', '')"),
            "country": f"regexp_extract(number, r'^(?:{'|'.join(lengths_by_code)}|{LONG_CALLING_CODE})', 0)",
            "national": "substr(number, length(country) + 1)",
            "lengths": f"coalesce(try_element_at(map({map_entries}), country), array{USUAL_PHONE_LENGTHS})",
        },
        f"""country != '' AND length(national) >= lengths[0] AND length(national) <= lengths[1]
            AND (national NOT LIKE '0%' OR country IN {LEADING_ZERO_CODES})""",
        _to_digit_array("substr(national, 2, lengths[0] - 1)"),
        "array_repeat(10, lengths[0] - 1)",
        _restore_layout(
            f"country || left(national, 1) || array_join(image || {trailing_digits}, '')",
            digit_pattern,
        ),
    )


def _date(day_first: bool) -> Format:
    """Build the date format.

    Each day is mapped within its equivalence class, so its pseudonym fits every layout and parses the same way.
    """
    token_pattern = "[0-9]+|[A-Za-z]+"
    month_abbrs = tuple(month_name[:3] for month_name in MONTHS)
    field_order = f"""CASE WHEN numbers[0] > 99 THEN 'ymd' WHEN tokens[0] >= 'A' OR numbers[1] > 12 THEN 'mdy'
                     WHEN tokens[1] >= 'A' OR numbers[0] > 12 OR contains(value, '.') OR {day_first} THEN 'dmy'
                     ELSE 'mdy' END"""
    year, month, day = (f"numbers[instr(units, '{unit}') - 1]" for unit in "ymd")
    year_step = "if(size(days) = 1, 4, 1)"
    first_year = f"if(size(days) = 1, {FIRST_LEAP_YEAR}, {FIRST_YEAR})"
    new_year = f"{first_year} + image[0] * {year_step}"
    new_month_day = "days[int(image[1])]"
    field_value = f"CASE unit WHEN 'y' THEN {new_year} WHEN 'm' THEN {new_month_day} div 100 ELSE {new_month_day} % 100 END"
    month_name = f"if(length(token) = 3 AND token != 'May', array{month_abbrs}, array{tuple(MONTHS)})[int({field_value}) - 1]"
    format_token = f"(token, unit) -> if(token < 'A', lpad(string({field_value}), length(token), '0'), {month_name})"
    return Format(
        "date",
        (
            r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}",
            r"(?:{0}) \d\d?,? \d{{4}}|\d\d? (?:{0}),? \d{{4}}".format(
                "|".join([*MONTHS, *month_abbrs])
            ),
        ),
        {
            "tokens": f"regexp_extract_all(value, '{token_pattern}', 0)",
            "numbers": f"transform(tokens, t -> if(t < 'A', int(t), array_position(array{month_abbrs}, left(t, 3))))",
            "units": field_order,
            "days": f"get(filter({_lookup_table_sql(day_equivalence_classes())}, own -> array_contains(own, 100 * {month} + {day})), 0)",
        },
        f"days IS NOT NULL AND {year} >= {first_year} AND {year} < {END_YEAR} AND {year} % {year_step} = 0",
        f"array(({year} - {first_year}) div {year_step}, array_position(days, 100 * {month} + {day}) - 1)",
        f"array(({END_YEAR} - {first_year}) div {year_step}, size(days))",
        _interleave(
            f"split(value, '{token_pattern}')",
            f"zip_with(tokens, split(units, ''), {format_token})",
        ),
    )


def _lookup_table_sql(rows: list[list[int]]) -> str:
    return f"from_json('{json.dumps(rows)}', 'array<array<int>>')"


def _strip_non_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _to_digit_array(digits: str) -> str:
    return f"CAST(split({digits}, '') AS array<int>)"


def _restore_layout(
    replacements: str, char_pattern: str = "[0-9]", text: str = "value"
) -> str:
    """Build SQL that replaces each `char_pattern` match in `text` with the next character of `replacements`."""
    return _interleave(
        f"split({text}, r'{char_pattern}')", f"split({replacements}, '')"
    )


def _interleave(separators: str, values: str) -> str:
    return f"array_join(zip_with({separators}, {values}, (gap, new) -> concat_ws('', gap, new)), '')"
